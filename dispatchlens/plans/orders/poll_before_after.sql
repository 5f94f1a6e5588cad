WITH
-- include plans/order_findings.sql
SELECT order_id, polling_event_creation_time_before_order, polling_event_creation_time_after_order
FROM report
