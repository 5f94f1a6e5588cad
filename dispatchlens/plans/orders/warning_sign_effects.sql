WITH
-- include plans/order_findings.sql
, orders AS (
  SELECT *, count(*) OVER () AS fleet_orders, sum(missed::INT) OVER () AS fleet_missed,
         count(*) OVER (PARTITION BY device_id) AS n,
         sum(missed::INT) OVER (PARTITION BY device_id) AS m
  FROM findings WHERE device_id IS NOT NULL AND order_creation_time IS NOT NULL
), signs AS (
  SELECT order_id, 'error' AS kind, error_code AS sign FROM window_polls
  WHERE window_name = '3minbefore' AND error_code IS NOT NULL
  UNION SELECT order_id, 'silence', 'NO_POLLS' FROM orders WHERE polls_before = 0
  UNION SELECT order_id, 'status', status FROM orders
), strata AS (
  SELECT kind, sign, device_id, fleet_orders, fleet_missed, n, m,
         count(*) AS e, count(*) FILTER (missed) AS a
  FROM signs JOIN orders USING (order_id) GROUP BY ALL
)
SELECT kind, sign, sum(e)::BIGINT AS orders, sum(a)::BIGINT AS missed_orders,
       sum(a) * (fleet_orders - sum(e)) / nullif((fleet_missed - sum(a)) * sum(e), 0)
         AS crude_ratio,
       sum(a * (n - e) / n) / nullif(sum((m - a) * e / n), 0) AS adjusted_ratio
FROM strata GROUP BY kind, sign, fleet_orders, fleet_missed
