-- Shared expressions: one status row per device and time, runs of equal status, and outages.
kept_statuses AS (
  SELECT * FROM connectivity_status WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY device_id, creation_time ORDER BY seq) = 1
), flagged_statuses AS (
  SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS is_change,
         lead(creation_time) OVER w AS next_time
  FROM kept_statuses WINDOW w AS (PARTITION BY device_id ORDER BY creation_time)
), run_statuses AS (
  SELECT *, max(CASE WHEN is_change THEN creation_time END)
              OVER (PARTITION BY device_id ORDER BY creation_time) AS valid_from
  FROM flagged_statuses
), runs AS (
  SELECT device_id, valid_from, lead(valid_from) OVER w AS valid_to, status, count(*) AS log_rows,
         lead(status) OVER w AS next_status
  FROM run_statuses GROUP BY device_id, valid_from, status
  WINDOW w AS (PARTITION BY device_id ORDER BY valid_from)
), outages AS (
  SELECT device_id, valid_from AS offline_since, valid_to AS offline_until, next_status
  FROM runs WHERE status = 'OFFLINE'
)
