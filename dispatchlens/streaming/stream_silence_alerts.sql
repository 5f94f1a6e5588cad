WITH contacts AS (
  SELECT DISTINCT device_id, creation_time AS last_contact FROM polling_events
  WHERE device_id IS NOT NULL AND creation_time IS NOT NULL AND error_code IS NULL
), followed AS (
  SELECT *, lead(last_contact) OVER (PARTITION BY device_id ORDER BY last_contact) AS resumed_time
  FROM contacts
)
SELECT *, (epoch_us(resumed_time) - epoch_us(last_contact)) / 1e6 AS silent_seconds
FROM followed
WHERE resumed_time IS NULL OR resumed_time > last_contact + INTERVAL 180 SECOND
