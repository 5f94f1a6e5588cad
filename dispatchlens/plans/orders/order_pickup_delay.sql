WITH
-- include plans/order_findings.sql
SELECT order_id, last_success_time, pickup_time, pickup_seconds,
       count(error_code) FILTER (micros >= 0 AND coalesce(creation_time < pickup_time, true))
         AS failed_polls
FROM findings LEFT JOIN order_polls USING (order_id)
GROUP BY 1, 2, 3, 4
