SELECT seq, device_id, status,
       (epoch_us(received_time) - epoch_us(creation_time)) / 1e6 AS delay_seconds,
       (epoch_us(received_time) - epoch_us(creation_time)) / 6e7 AS delay_minutes
FROM connectivity_status
