WITH
-- include plans/status_runs.sql
SELECT order_id, coalesce(status, 'UNKNOWN') AS status, valid_from AS status_since,
       creation_time AS last_logged_time
FROM device_orders o
LEFT JOIN run_statuses s ON s.device_id = o.device_id AND s.creation_time <= o.order_creation_time
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY creation_time DESC) = 1
