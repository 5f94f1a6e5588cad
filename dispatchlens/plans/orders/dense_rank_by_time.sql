WITH
-- include plans/order_findings.sql
, sides AS (
  SELECT *, 'before' AS side FROM order_polls WHERE micros <= 0
  UNION ALL
  SELECT *, 'after' FROM order_polls WHERE micros >= 0
)
SELECT order_id, side, seq,
       dense_rank() OVER (PARTITION BY order_id, side ORDER BY abs(micros))::INT AS time_rank,
       creation_time, status_code
FROM sides
QUALIFY time_rank <= 3
