WITH
-- include plans/status_runs.sql
, recent AS (
  SELECT d.device_id, d.offline_since, count(*) AS drops
  FROM outages d JOIN outages e
    ON e.device_id = d.device_id
   AND e.offline_since BETWEEN d.offline_since - INTERVAL 10 MINUTE AND d.offline_since
  GROUP BY 1, 2
)
SELECT device_id, max(drops) AS peak_drops,
       first(offline_since ORDER BY drops DESC, offline_since) AS peak_time, count(*) AS total_drops
FROM recent
GROUP BY device_id
HAVING max(drops) >= 4
