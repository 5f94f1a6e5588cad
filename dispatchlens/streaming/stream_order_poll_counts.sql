WITH pairs AS (
  SELECT order_id, epoch_us(creation_time) - epoch_us(order_creation_time) AS micros
  FROM device_orders
  LEFT JOIN (FROM polling_events WHERE received_time <= creation_time + INTERVAL 10 MINUTE)
    USING (device_id)
)
SELECT order_id,
       count(*) FILTER (micros BETWEEN -180000000 AND 0) AS tot_cnt_of_poll_evnt_3minbefore,
       count(*) FILTER (micros BETWEEN 0 AND 180000000) AS tot_cnt_of_poll_evnt_3minafter,
       count(*) FILTER (micros BETWEEN -3600000000 AND 0) AS tot_cnt_of_poll_evnt_OneHourBefore
FROM pairs
GROUP BY order_id
