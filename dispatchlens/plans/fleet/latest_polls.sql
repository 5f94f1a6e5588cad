SELECT seq, device_id, creation_time, status_code, error_code,
       seq = min(seq) OVER (PARTITION BY device_id, creation_time) AS is_first
FROM polling_events WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
QUALIFY creation_time = max(creation_time) OVER (PARTITION BY device_id)
