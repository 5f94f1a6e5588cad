SELECT o.order_id, o.device_id, s.seq, s.status,
       (epoch_us(s.creation_time) - epoch_us(o.order_creation_time)) / 1e6 AS offset_seconds
FROM device_orders o LEFT JOIN connectivity_status s ON s.device_id = o.device_id
