WITH RECURSIVE failures AS (
  SELECT device_id, seq, creation_time, count(*) OVER (PARTITION BY device_id) AS total,
         row_number() OVER (PARTITION BY device_id ORDER BY creation_time, seq) AS n
  FROM polling_events WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
   AND error_code IS NOT NULL
), successors AS (
  SELECT f.device_id, f.seq, f.creation_time, f.n, coalesce(min(g.n), f.total + 1) AS next_n
  FROM failures f LEFT JOIN failures g
    ON g.device_id = f.device_id AND g.creation_time >= f.creation_time + INTERVAL 60 MINUTE
  GROUP BY f.device_id, f.seq, f.creation_time, f.n, f.total
), alerts AS (
  SELECT *, 1::BIGINT AS alert_no FROM successors WHERE n = 1
  UNION ALL
  SELECT s.*, a.alert_no + 1
  FROM alerts a JOIN successors s ON s.device_id = a.device_id AND s.n = a.next_n
)
SELECT device_id, alert_no, seq, creation_time AS alert_time, next_n - n - 1 AS suppressed
FROM alerts
