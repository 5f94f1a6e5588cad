WITH
-- include plans/order_findings.sql
, nearest AS (
  FROM order_polls WHERE micros <= 0 QUALIFY micros = max(micros) OVER (PARTITION BY order_id)
)
SELECT order_id, seq, creation_time, status_code, error_code
FROM device_orders LEFT JOIN nearest USING (order_id)
