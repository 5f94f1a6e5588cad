WITH
-- include plans/order_findings.sql
, failures AS (
  SELECT order_id, count(*) AS polls,
         CASE WHEN status_code = 0 THEN 1
              WHEN status_code BETWEEN 400 AND 499 THEN 2
              WHEN status_code BETWEEN 500 AND 599 THEN 3
              ELSE 4 END AS kind
  FROM window_polls WHERE window_name = '3minafter' GROUP BY order_id, kind
), commonest AS (
  SELECT order_id, sum(polls)::BIGINT AS failed_polls,
         ['no_response', 'client_error', 'server_error', 'other_error']
           [first(kind ORDER BY polls DESC, kind)] AS failure
  FROM failures GROUP BY order_id
)
SELECT order_id, device_id,
       CASE WHEN failure IS NOT NULL THEN failure
            WHEN status = 'OFFLINE' THEN 'logged_offline'
            WHEN poll_before IS NULL THEN 'never_polled'
            ELSE 'not_running' END AS cause,
       coalesce(failed_polls, 0) AS failed_polls, poll_before AS last_poll_time
FROM findings LEFT JOIN commonest USING (order_id)
WHERE missed AND device_id IS NOT NULL AND order_creation_time IS NOT NULL
