WITH
-- include plans/status_runs.sql
, days AS (
  SELECT device_id, unnest(generate_series(min(creation_time)::DATE::TIMESTAMP,
                                           max(creation_time), INTERVAL 1 DAY)) AS midnight
  FROM kept_statuses GROUP BY device_id
), held AS (
  SELECT device_id, midnight::DATE AS status_date, status,
         greatest(0, epoch_us(least(next_time, midnight + INTERVAL 1 DAY))
                     - epoch_us(greatest(creation_time, midnight))) AS micros
  FROM days JOIN flagged_statuses USING (device_id)
)
SELECT device_id, status_date,
       sum(if(status = 'ONLINE', micros, 0)) / 1e6 AS online_seconds,
       sum(if(status = 'OFFLINE', micros, 0)) / 1e6 AS offline_seconds,
       (86400000000 - sum(if(status IN ('ONLINE', 'OFFLINE'), micros, 0))) / 1e6 AS unknown_seconds
FROM held
GROUP BY 1, 2
