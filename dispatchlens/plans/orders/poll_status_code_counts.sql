WITH
-- include plans/order_findings.sql
SELECT order_id, window_name, status_code, count(*) AS polls
FROM window_polls
WHERE status_code IS NOT NULL
GROUP BY 1, 2, 3
