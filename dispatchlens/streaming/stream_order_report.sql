WITH
-- include plans/order_findings.sql
SELECT * FROM report
