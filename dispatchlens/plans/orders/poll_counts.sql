WITH
-- include plans/order_findings.sql
SELECT order_id, tot_cnt_of_poll_evnt_3minbefore, tot_cnt_of_poll_evnt_3minafter,
       tot_cnt_of_poll_evnt_OneHourBefore
FROM report
