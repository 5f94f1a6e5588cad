WITH drops AS (
  SELECT area_id, device_id, creation_time,
         lag(creation_time) OVER (PARTITION BY area_id ORDER BY creation_time) AS previous_time
  FROM connectivity_status JOIN (SELECT DISTINCT device_id, area_id FROM devices) USING (device_id)
  WHERE status = 'OFFLINE' AND creation_time IS NOT NULL AND area_id IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (creation_time > previous_time + INTERVAL 30 SECOND)
              OVER (PARTITION BY area_id ORDER BY creation_time) AS burst
  FROM drops
), incidents AS (
  SELECT area_id, burst, min(creation_time) AS incident_start, max(creation_time) AS incident_end,
         count(DISTINCT device_id) AS devices
  FROM numbered GROUP BY 1, 2 HAVING count(DISTINCT device_id) > 1
)
SELECT i.area_id, incident_start, incident_end, i.devices, count(DISTINCT order_id) AS orders
FROM incidents i
JOIN numbered n ON n.area_id = i.area_id AND n.burst = i.burst
LEFT JOIN device_orders o
  ON o.device_id = n.device_id
 AND order_creation_time BETWEEN incident_start AND incident_end + INTERVAL 3 MINUTE
GROUP BY 1, 2, 3, 4
