SELECT min(seq) AS first_seq, device_id, creation_time, status_code, error_code,
       min(received_time) AS first_received_time, count(*) AS copies
FROM polling_events
GROUP BY device_id, creation_time, status_code, error_code
