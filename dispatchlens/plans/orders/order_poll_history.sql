WITH
-- include plans/order_findings.sql
SELECT order_id, count(seq) AS device_polls,
       count(*) FILTER (micros <= 0) AS polls_before, count(*) FILTER (micros >= 0) AS polls_after,
       min(micros) / 6e7 AS min_offset_minutes, max(micros) / 6e7 AS max_offset_minutes
FROM device_orders LEFT JOIN order_polls USING (order_id)
GROUP BY order_id
