SELECT seq, device_id, creation_time, status_code, error_code
FROM polling_events
WHERE error_code <> ''
