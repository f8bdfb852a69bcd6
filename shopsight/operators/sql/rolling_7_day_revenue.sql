-- Daily completed revenue, zero-filled, with a trailing seven-day total.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
d AS (SELECT order_date, sum(net) AS revenue FROM nl WHERE order_date IS NOT NULL GROUP BY order_date),
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date FROM d),
f AS (SELECT days.order_date, coalesce(d.revenue, 0) AS revenue FROM days LEFT JOIN d ON days.order_date = d.order_date)
SELECT order_date, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(sum(revenue) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS revenue_7d
FROM f
