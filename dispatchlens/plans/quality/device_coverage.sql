WITH known AS (
  SELECT device_id FROM devices UNION SELECT device_id FROM device_orders
  UNION SELECT device_id FROM polling_events UNION SELECT device_id FROM connectivity_status
), counted AS (
  SELECT device_id, device_id IN (SELECT device_id FROM devices) AS registered,
         (SELECT count(*) FROM device_orders t WHERE t.device_id = k.device_id) AS orders,
         (SELECT count(*) FROM polling_events t WHERE t.device_id = k.device_id) AS polls,
         (SELECT count(*) FROM connectivity_status t WHERE t.device_id = k.device_id) AS status_rows
  FROM known k WHERE device_id IS NOT NULL
)
SELECT *, orders > 0 AND polls = 0 AND status_rows = 0 AS unobserved FROM counted
