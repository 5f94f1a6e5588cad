WITH
-- include plans/order_findings.sql
, labelled AS (
  SELECT coalesce(provider, 'UNKNOWN') AS provider, coalesce(model, 'UNKNOWN') AS model,
         device_id, missed, status
  FROM findings
  LEFT JOIN (SELECT DISTINCT device_id, provider, model FROM devices) USING (device_id)
  WHERE device_id IS NOT NULL AND order_creation_time IS NOT NULL
), grains AS (
  SELECT 'provider_model' AS grain, * FROM labelled
  UNION ALL SELECT 'provider', * REPLACE ('ALL' AS model) FROM labelled
  UNION ALL SELECT 'model', * REPLACE ('ALL' AS provider) FROM labelled
  UNION ALL SELECT 'total', * REPLACE ('ALL' AS provider, 'ALL' AS model) FROM labelled
)
SELECT grain, provider, model, count(*) AS orders, count(DISTINCT device_id) AS devices,
       count(*) FILTER (missed) AS missed_orders,
       count(*) FILTER (status = 'OFFLINE') AS offline_orders,
       count(*) FILTER (missed) / count(*) AS missed_share
FROM grains
GROUP BY 1, 2, 3
