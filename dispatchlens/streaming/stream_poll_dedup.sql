SELECT DISTINCT device_id, creation_time, status_code, error_code
FROM polling_events WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
