WITH
-- include plans/status_runs.sql
SELECT order_id, device_id, offline_since, offline_until, next_status,
       (epoch_us(offline_until) - epoch_us(order_creation_time)) / 1e6 AS wait_seconds,
       count(*) OVER (PARTITION BY device_id, offline_since) AS orders_in_outage
FROM device_orders JOIN outages USING (device_id)
WHERE order_creation_time >= offline_since
  AND (offline_until IS NULL OR order_creation_time < offline_until)
