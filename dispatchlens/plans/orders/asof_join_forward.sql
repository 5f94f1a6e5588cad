WITH
-- include plans/order_findings.sql
, nearest AS (
  FROM order_polls WHERE micros >= 0
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY micros, seq) = 1
)
SELECT order_id, seq, creation_time, status_code, error_code, micros / 1e6 AS wait_seconds
FROM device_orders LEFT JOIN nearest USING (order_id)
