WITH inputs AS (
  SELECT 'device_orders' AS table_name, device_id, order_creation_time AS time,
         order_id AS number, NULL::VARCHAR AS text
  FROM device_orders
  UNION ALL
  SELECT 'polling_events', device_id, creation_time, status_code, error_code FROM polling_events
  UNION ALL
  SELECT 'connectivity_status', device_id, creation_time, NULL, status FROM connectivity_status
), payloads AS (
  SELECT table_name, device_id, time, count(*) AS n FROM inputs GROUP BY 1, 2, 3, number, text
), instants AS (
  SELECT table_name, device_id, time, sum(n) AS n, count(*) AS payloads,
         device_id IS NOT NULL AND time IS NOT NULL AS placed
  FROM payloads GROUP BY 1, 2, 3
), names(table_name) AS (
  VALUES ('device_orders'), ('polling_events'), ('connectivity_status')
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (device_id IS NULL), 0)::BIGINT AS null_devices,
       coalesce(sum(n) FILTER (time IS NULL), 0)::BIGINT AS null_times,
       count(*) FILTER (placed AND n > 1) AS tied_instants,
       count(*) FILTER (placed AND payloads > 1) AS conflicting_instants,
       min(time) AS first_time, max(time) AS last_time
FROM names LEFT JOIN instants USING (table_name)
GROUP BY table_name
