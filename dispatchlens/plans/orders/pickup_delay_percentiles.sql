WITH
-- include plans/order_findings.sql
, delays AS (
  SELECT order_creation_time::DATE AS order_date, coalesce(provider, 'UNKNOWN') AS provider,
         count(*) AS orders, count(pickup_seconds) AS n,
         list(pickup_seconds ORDER BY pickup_seconds NULLS LAST) AS ascending
  FROM findings LEFT JOIN (SELECT DISTINCT device_id, provider FROM devices) USING (device_id)
  WHERE device_id IS NOT NULL AND order_creation_time IS NOT NULL
  GROUP BY 1, 2
)
SELECT order_date, provider, orders, orders - n AS never_picked_up,
       ascending[(n * 50 + 99) // 100] AS p50_seconds,
       ascending[(n * 90 + 99) // 100] AS p90_seconds,
       ascending[(n * 99 + 99) // 100] AS p99_seconds
FROM delays
