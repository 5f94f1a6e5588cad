WITH leads AS (
  SELECT device_id, (epoch_us(creation_time) - epoch_us(received_time)) / 1e6 AS seconds
  FROM (FROM polling_events UNION ALL BY NAME FROM connectivity_status)
  WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
)
SELECT device_id, count(*) AS log_rows,
       count(*) FILTER (seconds < -30 * 86400) AS rows_far_behind,
       count(*) FILTER (seconds > 30 * 86400) AS rows_far_ahead,
       coalesce(max(seconds) FILTER (seconds BETWEEN 0 AND 30 * 86400), 0) AS lead_seconds,
       CASE WHEN rows_far_behind + rows_far_ahead > 0 THEN 'wrong_date'
            WHEN lead_seconds > 0 THEN 'fast' ELSE 'ok' END AS verdict
FROM leads GROUP BY device_id
