SELECT order_id, coalesce(device_id, 0) AS device_id,
       coalesce(strftime(order_creation_time, '%Y-%m-%d %H:%M:%S.%f'), '0') AS order_creation_time
FROM device_orders
