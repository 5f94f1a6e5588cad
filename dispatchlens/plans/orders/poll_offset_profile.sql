WITH
-- include plans/order_findings.sql
SELECT floor(micros / 6e7)::INT AS offset_minute, count(*) AS polls,
       count(error_code) AS failed_polls, count(DISTINCT order_id) AS orders
FROM order_polls
WHERE micros BETWEEN -3600000000 AND 180000000
GROUP BY 1
