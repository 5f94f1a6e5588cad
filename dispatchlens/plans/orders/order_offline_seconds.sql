WITH
-- include plans/status_runs.sql
, spans AS (
  SELECT order_id, epoch_us(offline_since) - epoch_us(order_creation_time) AS low,
         coalesce(epoch_us(offline_until) - epoch_us(order_creation_time), 180000000) AS high
  FROM device_orders JOIN outages USING (device_id)
  WHERE order_creation_time IS NOT NULL
  UNION ALL
  SELECT order_id, 0, 0 FROM device_orders
)
SELECT order_id,
       sum(greatest(0, least(high, 0) - greatest(low, -180000000))) / 1e6 AS offline_3min_before,
       sum(greatest(0, least(high, 180000000) - greatest(low, 0))) / 1e6 AS offline_3min_after,
       sum(greatest(0, least(high, 0) - greatest(low, -3600000000))) / 1e6 AS offline_hour_before
FROM spans
GROUP BY order_id
