WITH
-- include plans/status_runs.sql
SELECT device_id, valid_from, valid_to, status, log_rows FROM runs
