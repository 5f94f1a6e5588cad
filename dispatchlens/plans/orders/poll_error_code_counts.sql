WITH
-- include plans/order_findings.sql
SELECT order_id, window_name, coalesce(error_code, 'WITHOUT_ERR') AS error_code, count(*) AS polls
FROM window_polls
GROUP BY 1, 2, 3
