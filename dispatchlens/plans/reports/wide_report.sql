-- Shared expressions: the report with the default code columns.
-- include plans/order_findings.sql
, code_counts AS (
  SELECT order_id,
         count(*) FILTER (window_name = '3minbefore' AND status_code = 0)
           AS tot_cnt_of_poll_stat_code_evnt_3minbefore_0,
         count(*) FILTER (window_name = '3minbefore' AND status_code = 200)
           AS tot_cnt_of_poll_stat_code_evnt_3minbefore_200,
         count(*) FILTER (window_name = '3minbefore' AND status_code = 401)
           AS tot_cnt_of_poll_stat_code_evnt_3minbefore_401,
         count(*) FILTER (window_name = '3minbefore' AND status_code = 500)
           AS tot_cnt_of_poll_stat_code_evnt_3minbefore_500,
         count(*) FILTER (window_name = '3minafter' AND status_code = 0)
           AS tot_cnt_of_poll_stat_code_evnt_3minafter_0,
         count(*) FILTER (window_name = '3minafter' AND status_code = 200)
           AS tot_cnt_of_poll_stat_code_evnt_3minafter_200,
         count(*) FILTER (window_name = '3minafter' AND status_code = 401)
           AS tot_cnt_of_poll_stat_code_evnt_3minafter_401,
         count(*) FILTER (window_name = '3minafter' AND status_code = 500)
           AS tot_cnt_of_poll_stat_code_evnt_3minafter_500,
         count(*) FILTER (window_name = 'OneHourBefore' AND status_code = 0)
           AS tot_cnt_of_poll_stat_code_evnt_OneHourBefore_0,
         count(*) FILTER (window_name = 'OneHourBefore' AND status_code = 200)
           AS tot_cnt_of_poll_stat_code_evnt_OneHourBefore_200,
         count(*) FILTER (window_name = 'OneHourBefore' AND status_code = 401)
           AS tot_cnt_of_poll_stat_code_evnt_OneHourBefore_401,
         count(*) FILTER (window_name = 'OneHourBefore' AND status_code = 500)
           AS tot_cnt_of_poll_stat_code_evnt_OneHourBefore_500,
         count(*) FILTER (window_name = '3minbefore' AND error_label = 'AUTH_ERROR')
           AS tot_cnt_of_poll_stat_code_evnt_3minbefore_AUTH_ERROR,
         count(*) FILTER (window_name = '3minbefore' AND error_label = 'SERVER_ERROR')
           AS tot_cnt_of_poll_stat_code_evnt_3minbefore_SERVER_ERROR,
         count(*) FILTER (window_name = '3minbefore' AND error_label = 'TIMEOUT')
           AS tot_cnt_of_poll_stat_code_evnt_3minbefore_TIMEOUT,
         count(*) FILTER (window_name = '3minbefore' AND error_label = 'WITHOUT_ERR')
           AS tot_cnt_of_poll_stat_code_evnt_3minbefore_WITHOUT_ERR,
         count(*) FILTER (window_name = '3minafter' AND error_label = 'AUTH_ERROR')
           AS tot_cnt_of_poll_stat_code_evnt_3minafter_AUTH_ERROR,
         count(*) FILTER (window_name = '3minafter' AND error_label = 'SERVER_ERROR')
           AS tot_cnt_of_poll_stat_code_evnt_3minafter_SERVER_ERROR,
         count(*) FILTER (window_name = '3minafter' AND error_label = 'TIMEOUT')
           AS tot_cnt_of_poll_stat_code_evnt_3minafter_TIMEOUT,
         count(*) FILTER (window_name = '3minafter' AND error_label = 'WITHOUT_ERR')
           AS tot_cnt_of_poll_stat_code_evnt_3minafter_WITHOUT_ERR,
         count(*) FILTER (window_name = 'OneHourBefore' AND error_label = 'AUTH_ERROR')
           AS tot_cnt_of_poll_stat_code_evnt_OneHourBefore_AUTH_ERROR,
         count(*) FILTER (window_name = 'OneHourBefore' AND error_label = 'SERVER_ERROR')
           AS tot_cnt_of_poll_stat_code_evnt_OneHourBefore_SERVER_ERROR,
         count(*) FILTER (window_name = 'OneHourBefore' AND error_label = 'TIMEOUT')
           AS tot_cnt_of_poll_stat_code_evnt_OneHourBefore_TIMEOUT,
         count(*) FILTER (window_name = 'OneHourBefore' AND error_label = 'WITHOUT_ERR')
           AS tot_cnt_of_poll_stat_code_evnt_OneHourBefore_WITHOUT_ERR
  FROM device_orders
  LEFT JOIN (SELECT *, coalesce(error_code, 'WITHOUT_ERR') AS error_label FROM window_polls)
    USING (order_id)
  GROUP BY order_id
), wide_report AS (
  SELECT o.order_id, o.device_id, o.order_creation_time, tot_cnt_of_poll_evnt_3minbefore,
         tot_cnt_of_poll_evnt_3minafter, tot_cnt_of_poll_evnt_OneHourBefore, c.* EXCLUDE (order_id),
         polling_event_creation_time_before_order, polling_event_creation_time_after_order,
         TIME_OF_MOST_RECENT_CON_STAT, MOST_RECENT_CON_STAT
  FROM device_orders o
  JOIN report r ON r.order_id = o.order_id
  JOIN code_counts c ON c.order_id = o.order_id
)
