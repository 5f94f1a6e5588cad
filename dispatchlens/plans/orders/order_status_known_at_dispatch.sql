WITH
-- include plans/order_findings.sql
, known AS (
  FROM order_statuses WHERE micros <= 0 AND was_received
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY micros DESC, seq) = 1
)
SELECT order_id, coalesce(k.status, 'UNKNOWN') AS known_status, k.creation_time AS known_time,
       f.status AS final_status, f.status_time AS final_time,
       coalesce(k.status, 'UNKNOWN') <> f.status AS differs
FROM findings f LEFT JOIN known k USING (order_id)
