WITH combinations AS (
  SELECT coalesce(status_code::VARCHAR, 'NONE') AS status_label,
         coalesce(error_code, 'WITHOUT_ERR') AS error_label, count(*) AS polls,
         count(DISTINCT device_id) AS devices, min(creation_time) AS first_seen,
         max(creation_time) AS last_seen
  FROM polling_events GROUP BY 1, 2
)
SELECT *, polls / sum(polls) OVER (PARTITION BY status_label) AS share_of_status FROM combinations
