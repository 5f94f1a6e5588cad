WITH
-- include plans/quality/log_arrivals.sql
SELECT table_name, received_time::DATE AS received_date,
       CASE WHEN creation_time IS NULL THEN 'no_time' WHEN delay < 0 THEN 'early'
            WHEN delay <= 60000000 THEN 'minute' WHEN delay <= 3600000000 THEN 'hour'
            WHEN delay <= 86400000000 THEN 'day' ELSE 'longer' END AS band,
       count(*) AS row_count, count(DISTINCT device_id) AS devices,
       max(delay) / 1e6 AS max_delay_seconds
FROM arrivals
GROUP BY 1, 2, 3
