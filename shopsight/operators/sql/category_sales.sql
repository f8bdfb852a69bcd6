-- Orders, units, revenue, mean unit price and discounts per category over completed lines.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id)
SELECT p.category, CAST(count(DISTINCT nl.order_id) AS BIGINT) AS orders,
       CAST(sum(nl.quantity) AS BIGINT) AS units_sold, CAST(sum(nl.net) AS DECIMAL(38,2)) AS revenue,
       CAST((CAST(CASE WHEN CAST((count(nl.unit_price)) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((sum(nl.unit_price)) * 100 AS HUGEINT)) * sign(CAST((count(nl.unit_price)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(nl.unit_price)) * 100 AS HUGEINT)) * 100 + abs(CAST((count(nl.unit_price)) * 100 AS HUGEINT))) // (2 * abs(CAST((count(nl.unit_price)) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS avg_unit_price,
       CAST(sum(nl.discount_amount) AS DECIMAL(38,2)) AS total_discounts
FROM nl JOIN products p ON nl.product_id = p.product_id
GROUP BY p.category
