WITH first_orders AS (
  FROM device_orders WHERE order_creation_time < TIMESTAMP '2024-03-10'
), first_polls AS (
  FROM polling_events WHERE received_time < TIMESTAMP '2024-03-10'
), first_statuses AS (
  FROM connectivity_status WHERE received_time < TIMESTAMP '2024-03-10'
), first_report AS (
  WITH device_orders AS (FROM first_orders), polling_events AS (FROM first_polls),
       connectivity_status AS (FROM first_statuses),
-- include plans/order_findings.sql
  SELECT * FROM report
), final_report AS (
  WITH
-- include plans/order_findings.sql
  SELECT * FROM report
), unchanged AS (
  SELECT * FROM final_report INTERSECT SELECT * FROM first_report
)
SELECT *, CASE WHEN order_id IN (SELECT order_id FROM unchanged) THEN 'unchanged'
               WHEN order_id IN (SELECT order_id FROM first_orders) THEN 'updated'
               ELSE 'inserted' END AS merge_action
FROM final_report
