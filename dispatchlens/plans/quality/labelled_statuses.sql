SELECT seq, device_id, creation_time, coalesce(status, 'UNKNOWN') AS status FROM connectivity_status
