WITH
-- include plans/status_runs.sql
, changes AS (
  SELECT date_trunc('minute', offline_since) AS minute_start, 1 AS step FROM outages
  UNION ALL
  SELECT date_trunc('minute', offline_until), -1 FROM outages WHERE offline_until IS NOT NULL
)
SELECT minute_start, count(*) FILTER (step = 1) AS outages_begun,
       count(*) FILTER (step = -1) AS outages_ended,
       (sum(sum(step)) OVER (ORDER BY minute_start))::BIGINT AS offline_devices
FROM changes
GROUP BY minute_start
