WITH RECURSIVE considered AS (
  SELECT DISTINCT device_id, area_id FROM devices WHERE area_id IS NOT NULL
), minutes AS (
  SELECT DISTINCT device_id, area_id, date_trunc('minute', creation_time) AS minute
  FROM connectivity_status JOIN considered USING (device_id) WHERE status = 'OFFLINE'
), linked AS (
  SELECT a.device_id, b.device_id AS neighbour
  FROM minutes a JOIN minutes b
    ON a.area_id = b.area_id AND a.minute = b.minute AND a.device_id <> b.device_id
  GROUP BY 1, 2 HAVING count(*) > 1
), reached AS (
  SELECT device_id, device_id AS other FROM considered
  UNION
  SELECT r.device_id, l.neighbour FROM reached r JOIN linked l ON l.device_id = r.other
)
SELECT r.device_id, min(other) AS group_id, count(*) AS group_size, count(l.neighbour) AS links
FROM reached r LEFT JOIN linked l ON l.device_id = r.device_id AND l.neighbour = r.other
GROUP BY r.device_id
