WITH pairs AS (
  SELECT s.seq, s.device_id, p.error_code,
         epoch_us(p.creation_time) - epoch_us(s.creation_time) AS micros
  FROM connectivity_status s LEFT JOIN polling_events p ON p.device_id = s.device_id
  WHERE s.status = 'OFFLINE'
)
SELECT seq, device_id,
       count(*) FILTER (micros BETWEEN -180000000 AND 0) AS polls_3min_before,
       count(error_code) FILTER (micros BETWEEN -180000000 AND 0) AS failed_3min_before,
       count(*) FILTER (micros BETWEEN 0 AND 180000000) AS polls_3min_after,
       count(error_code) FILTER (micros BETWEEN 0 AND 180000000) AS failed_3min_after,
       count(*) FILTER (micros BETWEEN -3600000000 AND 0) AS polls_hour_before,
       count(error_code) FILTER (micros BETWEEN -3600000000 AND 0) AS failed_hour_before
FROM pairs
GROUP BY seq, device_id
