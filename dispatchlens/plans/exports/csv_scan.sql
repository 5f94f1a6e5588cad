WITH
-- include plans/exports/csv_records.sql
SELECT file_id, line_no, device_id, record_time AS creation_time, status_code, label AS error_code
FROM good
WHERE file_name = 'polling.csv'
