SELECT * EXCLUDE (row_index) FROM device_orders
