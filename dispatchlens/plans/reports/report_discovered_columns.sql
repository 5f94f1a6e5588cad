WITH
-- include plans/order_findings.sql
, cells AS (
  SELECT order_id, '_x' AS suffix, window_number, status_code AS number,
         window_name || '_' || status_code AS label
  FROM window_polls WHERE status_code IS NOT NULL
  UNION ALL
  SELECT order_id, '_y', window_number, 0, window_name || '_' || coalesce(error_code, 'WITHOUT_ERR')
  FROM window_polls
)
SELECT row_number() OVER (ORDER BY suffix, window_number, number, label)::INT AS position,
       'tot_cnt_of_poll_stat_code_evnt_' || label
         || CASE WHEN count(*) OVER (PARTITION BY label) > 1 THEN suffix ELSE '' END AS column_name,
       count(*) AS total, count(DISTINCT order_id) AS nonzero_orders
FROM cells
GROUP BY suffix, window_number, number, label
