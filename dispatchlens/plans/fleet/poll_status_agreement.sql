WITH
-- include plans/status_runs.sql
SELECT p.device_id, coalesce(s.status, 'UNKNOWN') AS status, count(*) AS polls,
       count(error_code) AS failed_polls, count(error_code) / count(*) AS failed_share
FROM polling_events p
LEFT JOIN flagged_statuses s
  ON s.device_id = p.device_id AND s.creation_time <= p.creation_time
 AND p.creation_time < coalesce(s.next_time, TIMESTAMP 'infinity')
WHERE p.device_id IS NOT NULL AND p.creation_time IS NOT NULL
GROUP BY 1, 2
