-- Completed orders and revenue of each order month as known at each month-end close up to September 2025.
WITH months AS (SELECT DISTINCT date_trunc('month', order_date)::DATE AS order_month FROM order_headers
                WHERE order_date IS NOT NULL),
closes AS (SELECT unnest(generate_series(min(order_month)::TIMESTAMP, TIMESTAMP '2025-09-01', INTERVAL 1 MONTH))::DATE AS close
           FROM months),
grid AS (SELECT order_month, close, ((close + INTERVAL 1 MONTH)::TIMESTAMP AT TIME ZONE 'UTC') AS until
         FROM months JOIN closes ON close >= order_month),
ends AS (SELECT close, ((close + INTERVAL 1 MONTH)::TIMESTAMP AT TIME ZONE 'UTC') AS until FROM closes),
status AS (SELECT c.close, e.order_id, arg_max(e.order_status, (e.event_time,
                  CASE e.order_status WHEN 'Shipped' THEN 1 WHEN 'Completed' THEN 2 WHEN 'Cancelled' THEN 2
                       WHEN 'Returned' THEN 3 ELSE 0 END, e.event_id)) AS order_status
           FROM ends c JOIN order_status_log e ON e.ingested_at < c.until GROUP BY c.close, e.order_id),
known AS (SELECT s.close, date_trunc('month', h.order_date)::DATE AS order_month, h.order_id, c.until
          FROM status s JOIN ends c ON s.close = c.close JOIN order_headers h ON s.order_id = h.order_id
          WHERE s.order_status = 'Completed' AND (h.created_at IS NULL OR h.created_at < c.until)),
lines AS (SELECT DISTINCT * FROM order_items),
counts AS (SELECT order_month, close, count(*) AS orders FROM known GROUP BY ALL),
sums AS (SELECT k.order_month, k.close, sum(quantity * unit_price - discount_amount) AS revenue
         FROM known k JOIN lines l ON k.order_id = l.order_id AND (l.created_at IS NULL OR l.created_at < k.until)
         GROUP BY ALL),
r AS (SELECT g.order_month, g.close, coalesce(c.orders, 0) AS orders, coalesce(s.revenue, 0) AS revenue
      FROM grid g LEFT JOIN counts c USING (order_month, close) LEFT JOIN sums s USING (order_month, close))
SELECT strftime(order_month, '%Y-%m') AS order_month, strftime(close, '%Y-%m') AS close_month,
       CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(revenue - coalesce(lag(revenue) OVER (PARTITION BY r.order_month ORDER BY close), 0) AS DECIMAL(38,2)) AS change
FROM r
