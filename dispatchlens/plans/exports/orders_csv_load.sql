WITH
-- include plans/exports/csv_records.sql
SELECT order_id, device_id, record_time AS order_creation_time, note, file_id,
       count(*) OVER (PARTITION BY order_id) AS copies
FROM good
WHERE file_name = 'orders.csv'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id, line_no) = 1
