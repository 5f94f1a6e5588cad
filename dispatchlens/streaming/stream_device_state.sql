WITH
-- include plans/status_runs.sql
, latest AS (
  FROM flagged_statuses WHERE next_time IS NULL
), contact AS (
  SELECT device_id, max(creation_time) AS last_poll_time,
         max(creation_time) FILTER (error_code IS NULL) AS last_success_time
  FROM polling_events WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
  GROUP BY device_id
)
SELECT device_id, coalesce(status, 'UNKNOWN') AS status, creation_time AS status_time,
       last_poll_time, last_success_time
FROM latest FULL JOIN contact USING (device_id)
