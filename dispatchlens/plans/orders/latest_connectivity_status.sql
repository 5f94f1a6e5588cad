WITH
-- include plans/order_findings.sql
SELECT order_id, TIME_OF_MOST_RECENT_CON_STAT, MOST_RECENT_CON_STAT FROM report
