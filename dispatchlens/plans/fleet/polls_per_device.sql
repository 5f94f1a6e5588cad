SELECT device_id, count(*) AS polls FROM polling_events WHERE device_id IS NOT NULL GROUP BY 1
