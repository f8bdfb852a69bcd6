-- Orders per order month by current status after the feed, with the month share.
WITH ev AS (SELECT DISTINCT event_id, order_id, order_status, event_time FROM order_status_log),
rk AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC,
                 CASE order_status WHEN 'Shipped' THEN 1 WHEN 'Completed' THEN 2 WHEN 'Cancelled' THEN 2
                                   WHEN 'Returned' THEN 3 ELSE 0 END DESC, event_id DESC) AS rn
       FROM ev),
cur AS (SELECT order_id, order_status, event_time FROM rk WHERE rn = 1),
st AS (SELECT h.order_id, h.order_date, CASE WHEN cur.order_id IS NULL THEN h.order_status ELSE cur.order_status END AS order_status,
              cur.event_time AS status_changed_at
       FROM order_headers h LEFT JOIN cur ON h.order_id = cur.order_id),
g AS (SELECT strftime(order_date, '%Y-%m') AS month, order_status, count(*) AS orders FROM st GROUP BY 1, 2)
SELECT month, order_status, CAST(orders AS BIGINT) AS orders,
       CAST((CAST(CASE WHEN CAST((sum(orders) OVER (PARTITION BY month)) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((orders) * 100 AS HUGEINT)) * sign(CAST((sum(orders) OVER (PARTITION BY month)) * 100 AS HUGEINT)) * ((2 * abs(CAST((orders) * 100 AS HUGEINT)) * 10000 + abs(CAST((sum(orders) OVER (PARTITION BY month)) * 100 AS HUGEINT))) // (2 * abs(CAST((sum(orders) OVER (PARTITION BY month)) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS share_pct
FROM g
