WITH
-- include plans/exports/csv_records.sql
SELECT file_id, line_no, file_name, reason, raw_line FROM records WHERE reason IS NOT NULL
