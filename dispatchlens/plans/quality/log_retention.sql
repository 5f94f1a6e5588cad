WITH logs AS (
  SELECT 'polling_events' AS table_name, seq, device_id, creation_time, received_time
  FROM polling_events
  UNION ALL
  SELECT 'connectivity_status', seq, device_id, creation_time, received_time
  FROM connectivity_status
), judged AS (
  SELECT *, CASE WHEN device_id IS NULL OR creation_time IS NULL THEN 'unmatchable'
                 WHEN creation_time >= TIMESTAMP '2024-03-09 23:00:00' THEN 'recent'
                 ELSE 'carried' END AS reason
  FROM logs
)
SELECT table_name, seq, device_id, creation_time, reason FROM judged
QUALIFY CASE reason
  WHEN 'unmatchable' THEN received_time >= TIMESTAMP '2024-03-09 23:00:00'
  WHEN 'recent' THEN true
  ELSE row_number() OVER (PARTITION BY table_name, device_id, reason
                          ORDER BY creation_time DESC, seq) = 1 END
