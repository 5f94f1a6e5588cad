WITH waited AS (
  SELECT *, unnest([60, 600, 3600, 21600, 86400]) AS wait_seconds
  FROM device_orders WHERE device_id IS NOT NULL AND order_creation_time IS NOT NULL
), per_order AS (
  SELECT order_id, wait_seconds,
         count(*) FILTER (
           creation_time BETWEEN order_creation_time - INTERVAL 60 MINUTE
                             AND order_creation_time + INTERVAL 3 MINUTE
           AND received_time > order_creation_time + to_seconds(180 + wait_seconds)
         ) AS missing
  FROM waited LEFT JOIN polling_events USING (device_id)
  GROUP BY order_id, wait_seconds
)
SELECT wait_seconds, count(*) AS orders, count(*) FILTER (missing = 0) AS settled_orders,
       sum(missing)::BIGINT AS missing_polls, settled_orders / count(*) AS settled_share
FROM per_order GROUP BY wait_seconds
