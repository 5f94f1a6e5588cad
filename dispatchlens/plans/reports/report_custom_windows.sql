WITH
-- include plans/order_findings.sql
SELECT o.order_id, w.window_name, count(p.seq) AS polls,
       count(p.seq) FILTER (p.error_code IS NULL) AS polls_without_error
FROM device_orders o
JOIN report_windows w ON true
LEFT JOIN order_polls p
  ON p.order_id = o.order_id
 AND p.micros BETWEEN w.start_seconds::BIGINT * 1000000 AND w.end_seconds::BIGINT * 1000000
GROUP BY o.order_id, w.window_name
