WITH periods AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, creation_time) AS period_start, count(*) AS polls,
         count(error_code) AS failed_polls
  FROM polling_events WHERE creation_time IS NOT NULL GROUP BY 1
), compared AS (
  SELECT p.period_start, p.polls, p.failed_polls,
         coalesce(sum(b.polls), 0)::BIGINT AS baseline_polls,
         coalesce(sum(b.failed_polls), 0)::BIGINT AS baseline_failed
  FROM periods p LEFT JOIN periods b
    ON b.period_start >= p.period_start - INTERVAL 6 HOUR AND b.period_start < p.period_start
  GROUP BY 1, 2, 3
)
SELECT *, failed_polls >= 10 AND failed_polls * baseline_polls > 3 * baseline_failed * polls
            AS is_spike
FROM compared
