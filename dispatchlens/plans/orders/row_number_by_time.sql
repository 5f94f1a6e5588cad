WITH
-- include plans/order_findings.sql
SELECT order_id,
       row_number() OVER (PARTITION BY order_id ORDER BY micros DESC, seq)::INT AS recency,
       seq, status, -micros / 1e6 AS age_seconds
FROM order_statuses
WHERE micros <= 0
QUALIFY recency <= 5
