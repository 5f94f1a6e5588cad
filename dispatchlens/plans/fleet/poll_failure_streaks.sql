WITH numbered AS (
  SELECT *, row_number() OVER w AS n, lead(creation_time) OVER w AS next_time
  FROM polling_events WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY creation_time, seq)
), failures AS (
  SELECT *, n - row_number() OVER (PARTITION BY device_id ORDER BY n) AS streak
  FROM numbered WHERE error_code IS NOT NULL
)
SELECT first(seq ORDER BY n) AS first_seq, device_id, min(creation_time) AS started,
       max(creation_time) AS last_failed, first(next_time ORDER BY n DESC) AS recovered,
       count(*) AS polls, first(error_code ORDER BY n) AS first_error_code
FROM failures
GROUP BY device_id, streak
HAVING count(*) >= 3
