-- Latest status per order from the whole status feed, with its distinct event count.
WITH ev AS (SELECT DISTINCT event_id, order_id, order_status, event_time FROM order_status_log),
rk AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC,
                 CASE order_status WHEN 'Shipped' THEN 1 WHEN 'Completed' THEN 2 WHEN 'Cancelled' THEN 2
                                   WHEN 'Returned' THEN 3 ELSE 0 END DESC, event_id DESC) AS rn,
                 count(*) OVER (PARTITION BY order_id) AS events
       FROM ev)
SELECT order_id, order_status, event_time AS status_changed_at, CAST(events AS BIGINT) AS events
FROM rk WHERE rn = 1
