WITH
-- include plans/exports/csv_records.sql
, placed AS MATERIALIZED (
  SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS place FROM good
), by_place AS (
  WITH device_orders AS (
    SELECT place AS order_id, device_id, record_time AS order_creation_time
    FROM placed WHERE file_name = 'orders.csv'
  ), polling_events AS (
    SELECT place AS seq, device_id, record_time AS creation_time, status_code, label AS error_code
    FROM placed WHERE file_name = 'polling.csv'
  ), connectivity_status AS (
    SELECT place AS seq, device_id, record_time AS creation_time, label AS status,
           record_time AS received_time
    FROM placed WHERE file_name = 'connectivity_status.csv'
  ),
-- include plans/reports/wide_report.sql
  SELECT * FROM wide_report
)
SELECT p.order_id, r.* EXCLUDE (order_id) FROM by_place r JOIN placed p ON p.place = r.order_id
