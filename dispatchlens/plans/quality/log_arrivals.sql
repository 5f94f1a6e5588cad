-- Shared expression: the rows of both logs with their delay.
arrivals AS (
  SELECT *, epoch_us(received_time) - epoch_us(creation_time) AS delay FROM (
    SELECT 'polling_events' AS table_name, seq, device_id, creation_time, received_time
    FROM polling_events
    UNION ALL
    SELECT 'connectivity_status', seq, device_id, creation_time, received_time
    FROM connectivity_status
  )
)
