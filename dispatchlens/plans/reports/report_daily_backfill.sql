WITH
-- include plans/order_findings.sql
SELECT coalesce(strftime(order_creation_time, '%Y-%m-%d'), 'undated') AS order_date,
       count(*) AS orders,
       sum(polls_before)::BIGINT AS polls_3min_before,
       sum(polls_after)::BIGINT AS polls_3min_after,
       sum(polls_hour_before)::BIGINT AS polls_hour_before,
       count(*) FILTER (poll_before::DATE < order_creation_time::DATE) AS poll_on_earlier_date,
       count(*) FILTER (poll_after::DATE > order_creation_time::DATE) AS poll_on_later_date,
       count(*) FILTER (status = 'OFFLINE') AS offline_orders
FROM findings
GROUP BY 1
