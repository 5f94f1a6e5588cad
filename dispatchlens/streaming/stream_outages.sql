WITH
-- include plans/status_runs.sql
SELECT device_id, offline_since, offline_until,
       (epoch_us(offline_until) - epoch_us(offline_since)) / 1e6 AS seconds
FROM outages
