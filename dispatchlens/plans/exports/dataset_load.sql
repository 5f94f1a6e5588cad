WITH
-- include plans/exports/csv_records.sql
, expected AS (
  SELECT DISTINCT folder, unnest(['orders.csv', 'polling.csv', 'connectivity_status.csv']) AS name
  FROM export_files
)
SELECT e.folder, e.name AS file_name, count(DISTINCT f.file_id) AS files,
       count(DISTINCT u.file_id) AS usable_files, count(line_no) - count(reason) AS good_records,
       count(reason) AS bad_records, min(record_time) FILTER (reason IS NULL) AS first_time,
       max(record_time) FILTER (reason IS NULL) AS last_time
FROM expected e
LEFT JOIN export_files f ON f.folder = e.folder AND f.file_name = e.name
LEFT JOIN usable u ON u.file_id = f.file_id
LEFT JOIN records r ON r.file_id = f.file_id
GROUP BY 1, 2
