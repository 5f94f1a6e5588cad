WITH s AS (
  SELECT device_id, seq, creation_time AS creation_time_x, status AS status_x
  FROM connectivity_status
), d AS (
  SELECT device_id, provider, status AS status_y, creation_time AS creation_time_y FROM devices
)
SELECT 'inner' AS join_type, * FROM s JOIN d USING (device_id)
UNION ALL SELECT 'left', * FROM s LEFT JOIN d USING (device_id)
UNION ALL SELECT 'right', * FROM s RIGHT JOIN d USING (device_id)
UNION ALL SELECT 'outer', * FROM s FULL JOIN d USING (device_id)
