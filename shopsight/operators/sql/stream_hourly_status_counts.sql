-- Distinct status events per UTC hour of event time and status.
WITH ev AS (SELECT DISTINCT event_id, order_status, event_time FROM order_status_log)
SELECT date_trunc('hour', event_time) AS window_start, order_status, CAST(count(*) AS BIGINT) AS events
FROM ev GROUP BY 1, 2
