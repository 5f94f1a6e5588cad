SELECT device_id, 'status_code' AS breakdown, status_code::VARCHAR AS code, count(*) AS polls
FROM polling_events WHERE device_id IS NOT NULL AND status_code IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT device_id, 'error_code', error_code, count(*)
FROM polling_events WHERE device_id IS NOT NULL GROUP BY 1, 3
