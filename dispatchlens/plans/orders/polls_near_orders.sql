WITH
-- include plans/order_findings.sql
SELECT order_id, seq, micros / 6e7 AS offset_minutes, status_code, error_code
FROM order_polls
WHERE abs(micros) <= 180000000
