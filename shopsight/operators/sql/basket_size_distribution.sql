-- Completed orders with lines by number of distinct products, with revenue, mean order total and share of orders.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_id, l.product_id, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
o AS (SELECT order_id, count(DISTINCT product_id) AS basket_size, sum(net) AS total FROM nl GROUP BY order_id),
s AS (SELECT basket_size, count(*) AS orders, sum(total) AS revenue, count(total) AS with_total FROM o GROUP BY basket_size),
w AS (SELECT *, sum(orders) OVER () AS all_orders FROM s)
SELECT CAST(basket_size AS BIGINT) AS basket_size, CAST(orders AS BIGINT) AS orders,
       CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST((CAST(CASE WHEN CAST((with_total) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((revenue) * 100 AS HUGEINT)) * sign(CAST((with_total) * 100 AS HUGEINT)) * ((2 * abs(CAST((revenue) * 100 AS HUGEINT)) * 100 + abs(CAST((with_total) * 100 AS HUGEINT))) // (2 * abs(CAST((with_total) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS avg_order_value,
       CAST((CAST(CASE WHEN CAST((all_orders) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((orders) * 100 AS HUGEINT)) * sign(CAST((all_orders) * 100 AS HUGEINT)) * ((2 * abs(CAST((orders) * 100 AS HUGEINT)) * 10000 + abs(CAST((all_orders) * 100 AS HUGEINT))) // (2 * abs(CAST((all_orders) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS share_of_orders_pct
FROM w
