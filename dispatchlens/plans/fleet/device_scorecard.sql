SELECT device_id, provider, model, orders, failed_polls, last_poll_time, offline_rows
FROM (SELECT DISTINCT device_id, provider, model FROM devices)
LEFT JOIN (SELECT device_id, count(*) AS orders FROM device_orders GROUP BY 1) USING (device_id)
LEFT JOIN (
  SELECT device_id, count(error_code) AS failed_polls, max(creation_time) AS last_poll_time
  FROM polling_events GROUP BY 1
) USING (device_id)
LEFT JOIN (
  SELECT device_id, count(*) FILTER (status = 'OFFLINE') AS offline_rows
  FROM connectivity_status GROUP BY 1
) USING (device_id)
