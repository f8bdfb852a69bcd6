-- Orders, revenue and mean line value per month since 2023-09-30.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id)
SELECT strftime(order_date, '%Y-%m') AS month, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(net) AS DECIMAL(38,2)) AS revenue,
       CAST((CAST(CASE WHEN CAST((count(net)) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((sum(net)) * 100 AS HUGEINT)) * sign(CAST((count(net)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(net)) * 100 AS HUGEINT)) * 100 + abs(CAST((count(net)) * 100 AS HUGEINT))) // (2 * abs(CAST((count(net)) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS avg_order_value
FROM nl WHERE order_date >= DATE '2023-09-30'
GROUP BY 1
