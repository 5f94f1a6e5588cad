WITH areas AS (
  SELECT DISTINCT device_id, area_id FROM devices
), orders AS (
  SELECT * FROM device_orders WHERE device_id IS NOT NULL AND order_creation_time IS NOT NULL
), options AS (
  SELECT order_id, order_creation_time, device_id, true AS is_own FROM orders
  UNION ALL
  SELECT o.order_id, o.order_creation_time, n.device_id, false
  FROM orders o JOIN areas a USING (device_id) JOIN areas n USING (area_id)
  WHERE n.device_id <> o.device_id
), checked AS (
  SELECT *,
         (SELECT max(creation_time) FROM polling_events p
          WHERE p.device_id = o.device_id AND error_code IS NULL
            AND creation_time BETWEEN order_creation_time - INTERVAL 3 MINUTE
                                  AND order_creation_time) AS contact,
         EXISTS (FROM polling_events p
                 WHERE p.device_id = o.device_id AND error_code IS NULL
                   AND creation_time BETWEEN order_creation_time
                                         AND order_creation_time + INTERVAL 3 MINUTE) AS pickup,
         (SELECT first(status ORDER BY creation_time DESC, seq) FROM connectivity_status s
          WHERE s.device_id = o.device_id AND creation_time <= order_creation_time) AS status
  FROM options o
)
SELECT own.order_id, count(other.device_id) AS candidates,
       first(other.device_id ORDER BY other.contact DESC, other.device_id) AS backup_device_id,
       own.pickup AS own_pickup,
       first(other.pickup ORDER BY other.contact DESC, other.device_id) AS backup_pickup
FROM checked own
LEFT JOIN (FROM checked WHERE NOT is_own AND contact IS NOT NULL
                          AND status IS DISTINCT FROM 'OFFLINE') other USING (order_id)
WHERE own.is_own AND own.contact IS NULL
GROUP BY own.order_id, own.pickup
