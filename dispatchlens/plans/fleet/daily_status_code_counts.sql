SELECT device_id, creation_time::DATE AS poll_date, count(*) AS polls,
       count(*) FILTER (status_code = 0) AS status_0,
       count(*) FILTER (status_code = 200) AS status_200,
       count(*) FILTER (status_code = 401) AS status_401,
       count(*) FILTER (status_code = 500) AS status_500,
       count(*) FILTER (status_code NOT IN (0, 200, 401, 500)) AS status_other
FROM polling_events WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
GROUP BY 1, 2
