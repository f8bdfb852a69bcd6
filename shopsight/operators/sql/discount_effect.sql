-- Discounted versus full-price completed lines per order month and category.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_id, l.product_id, co.order_date, l.quantity, l.unit_price, l.discount_amount,
         l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
g AS (
  SELECT strftime(nl.order_date, '%Y-%m') AS month, p.category, nl.discount_amount > 0 AS discounted,
         count(*) AS lines, count(DISTINCT nl.order_id) AS orders, sum(nl.quantity) AS units,
         sum(nl.quantity * nl.unit_price) AS gross, sum(nl.discount_amount) AS discounts, sum(nl.net) AS revenue
  FROM nl JOIN products p ON nl.product_id = p.product_id
  WHERE nl.order_date IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT month, category, discounted, CAST(lines AS BIGINT) AS lines, CAST(orders AS BIGINT) AS orders,
       CAST(units AS BIGINT) AS units, CAST(gross AS DECIMAL(38,2)) AS gross_revenue,
       CAST(discounts AS DECIMAL(38,2)) AS discounts, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST((CAST(CASE WHEN CAST((gross) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((discounts) * 100 AS HUGEINT)) * sign(CAST((gross) * 100 AS HUGEINT)) * ((2 * abs(CAST((discounts) * 100 AS HUGEINT)) * 10000 + abs(CAST((gross) * 100 AS HUGEINT))) // (2 * abs(CAST((gross) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS discount_pct
FROM g
