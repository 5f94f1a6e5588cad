WITH
-- include plans/order_findings.sql
, daily AS (
  SELECT order_creation_time::DATE AS order_date, device_id,
         count(*) FILTER (missed) AS missed_orders, count(*) AS orders
  FROM findings WHERE device_id IS NOT NULL AND order_creation_time IS NOT NULL
  GROUP BY 1, 2
)
SELECT order_date,
       row_number() OVER (
         PARTITION BY order_date ORDER BY missed_orders DESC, orders, device_id
       )::INT AS position,
       device_id, missed_orders, orders
FROM daily
WHERE missed_orders > 0
QUALIFY position <= 10
