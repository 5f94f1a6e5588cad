-- Shared expressions: every order beside every poll of its device, and the findings per order.
order_polls AS (
  SELECT o.order_id, p.seq, p.creation_time, p.status_code, p.error_code,
         epoch_us(p.creation_time) - epoch_us(o.order_creation_time) AS micros
  FROM device_orders o JOIN polling_events p USING (device_id)
), order_statuses AS (
  SELECT o.order_id, s.seq, s.creation_time, s.status,
         epoch_us(s.creation_time) - epoch_us(o.order_creation_time) AS micros,
         s.received_time <= o.order_creation_time AS was_received
  FROM device_orders o JOIN connectivity_status s USING (device_id)
), windows(window_number, window_name, low, high) AS (
  VALUES (1, '3minbefore', -180000000, 0), (2, '3minafter', 0, 180000000),
         (3, 'OneHourBefore', -3600000000, 0)
), window_polls AS (
  SELECT * FROM order_polls JOIN windows ON micros BETWEEN low AND high
), poll_findings AS (
  SELECT order_id,
         count(*) FILTER (micros BETWEEN -180000000 AND 0) AS polls_before,
         count(*) FILTER (micros BETWEEN 0 AND 180000000) AS polls_after,
         count(*) FILTER (micros BETWEEN -3600000000 AND 0) AS polls_hour_before,
         max(creation_time) FILTER (micros <= 0) AS poll_before,
         min(creation_time) FILTER (micros >= 0) AS poll_after,
         max(creation_time) FILTER (micros <= 0 AND error_code IS NULL) AS last_success_time,
         min(creation_time) FILTER (micros >= 0 AND error_code IS NULL) AS pickup_time,
         min(micros) FILTER (micros >= 0 AND error_code IS NULL) / 1e6 AS pickup_seconds,
         count(*) FILTER (micros BETWEEN 0 AND 180000000 AND error_code IS NULL) = 0 AS missed
  FROM device_orders LEFT JOIN order_polls USING (order_id)
  GROUP BY order_id
), latest_statuses AS (
  SELECT * FROM order_statuses WHERE micros <= 0
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY micros DESC, seq) = 1
), findings AS (
  SELECT p.*, o.device_id, o.order_creation_time, s.creation_time AS status_time,
         coalesce(s.status, 'UNKNOWN') AS status
  FROM device_orders o
  JOIN poll_findings p ON p.order_id = o.order_id
  LEFT JOIN latest_statuses s ON s.order_id = o.order_id
), report AS (
  SELECT order_id,
         polls_before AS tot_cnt_of_poll_evnt_3minbefore,
         polls_after AS tot_cnt_of_poll_evnt_3minafter,
         polls_hour_before AS tot_cnt_of_poll_evnt_OneHourBefore,
         poll_before AS polling_event_creation_time_before_order,
         poll_after AS polling_event_creation_time_after_order,
         status_time AS TIME_OF_MOST_RECENT_CON_STAT,
         status AS MOST_RECENT_CON_STAT
  FROM findings
)
