WITH gaps AS (
  SELECT *, epoch_us(creation_time) - lag(epoch_us(creation_time))
              OVER (PARTITION BY device_id ORDER BY creation_time, seq) AS gap
  FROM polling_events WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (gap > 600000000)
              OVER (PARTITION BY device_id ORDER BY creation_time, seq) AS session
  FROM gaps
)
SELECT device_id, min(creation_time) AS session_start, max(creation_time) AS session_end,
       count(*) AS polls, count(error_code) AS failed_polls,
       max(if(gap <= 600000000, gap, 0)) / 1e6 AS longest_gap_seconds
FROM numbered
GROUP BY device_id, session
