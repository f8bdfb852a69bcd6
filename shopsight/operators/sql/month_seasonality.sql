-- Completed orders, revenue and mean order total per calendar month, all years pooled.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
ot AS (SELECT order_id, order_date, sum(net) AS total FROM nl GROUP BY order_id, order_date)
SELECT monthname(order_date) AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(total) AS DECIMAL(38,2)) AS revenue,
       CAST((CAST(CASE WHEN CAST((count(total)) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((sum(total)) * 100 AS HUGEINT)) * sign(CAST((count(total)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(total)) * 100 AS HUGEINT)) * 100 + abs(CAST((count(total)) * 100 AS HUGEINT))) // (2 * abs(CAST((count(total)) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS avg_order_value
FROM ot WHERE order_date IS NOT NULL GROUP BY 1
