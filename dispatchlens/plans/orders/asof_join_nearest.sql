WITH
-- include plans/order_findings.sql
, nearest AS (
  FROM order_statuses WHERE abs(micros) <= 180000000
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY abs(micros), micros, seq) = 1
)
SELECT order_id, seq, status, micros / 1e6 AS offset_seconds
FROM device_orders LEFT JOIN nearest USING (order_id)
