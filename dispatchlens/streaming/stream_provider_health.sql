SELECT coalesce(provider, 'UNKNOWN') AS provider, date_trunc('hour', creation_time) AS hour_start,
       count(*) AS polls, count(error_code) AS failed_polls,
       count(*) FILTER (status_code = 0) AS no_response_polls
FROM polling_events LEFT JOIN (SELECT DISTINCT device_id, provider FROM devices) USING (device_id)
WHERE creation_time IS NOT NULL
GROUP BY 1, 2
