WITH windowed AS (
  SELECT device_id, error_code,
         time_bucket(INTERVAL 5 MINUTE, creation_time)
           - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS window_start
  FROM polling_events WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
)
SELECT device_id, window_start, count(*) AS polls, count(error_code) AS failed_polls
FROM windowed
GROUP BY 1, 2
HAVING count(*) >= 5 AND 2 * count(error_code) >= count(*)
