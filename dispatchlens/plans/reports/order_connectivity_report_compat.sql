-- Null devices match each other, so they are given a name of their own first.
WITH named_orders AS (
  SELECT * REPLACE (coalesce(device_id::VARCHAR, 'none') AS device_id) FROM device_orders
), named_polls AS (
  SELECT * REPLACE (coalesce(device_id::VARCHAR, 'none') AS device_id) FROM polling_events
), named_statuses AS (
  SELECT * REPLACE (coalesce(device_id::VARCHAR, 'none') AS device_id) FROM connectivity_status
), typed AS (
  WITH device_orders AS (FROM named_orders), polling_events AS (FROM named_polls),
       connectivity_status AS (FROM named_statuses),
-- include plans/reports/wide_report.sql
  SELECT * FROM wide_report
)
SELECT t.* REPLACE (
  coalesce(try_cast(t.device_id AS BIGINT), 0) AS device_id,
  coalesce(strftime(order_creation_time, '%Y-%m-%d %H:%M:%S.%f'), '0')
    AS order_creation_time,
  coalesce(strftime(polling_event_creation_time_before_order, '%Y-%m-%d %H:%M:%S.%f'), '0')
    AS polling_event_creation_time_before_order,
  coalesce(strftime(polling_event_creation_time_after_order, '%Y-%m-%d %H:%M:%S.%f'), '0')
    AS polling_event_creation_time_after_order,
  coalesce(strftime(TIME_OF_MOST_RECENT_CON_STAT, '%Y-%m-%d %H:%M:%S.%f'), '0')
    AS TIME_OF_MOST_RECENT_CON_STAT
)
FROM typed t
LEFT JOIN named_polls b
  ON b.device_id = t.device_id AND b.creation_time = polling_event_creation_time_before_order
LEFT JOIN named_polls a
  ON a.device_id = t.device_id AND a.creation_time = polling_event_creation_time_after_order
