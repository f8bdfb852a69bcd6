-- Completed revenue over category, state and year with subtotals and a grand total.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
x AS (SELECT p.category, c.state, CAST(year(nl.order_date) AS INTEGER) AS year, nl.net, nl.order_id
      FROM nl JOIN products p ON nl.product_id = p.product_id JOIN customers c ON nl.customer_id = c.customer_id)
SELECT 'category_state_year' AS level, category, state, year, CAST(sum(net) AS DECIMAL(38,2)) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders FROM x GROUP BY category, state, year
UNION ALL
SELECT 'category_year', category, NULL, year, CAST(sum(net) AS DECIMAL(38,2)), CAST(count(DISTINCT order_id) AS BIGINT)
FROM x GROUP BY category, year
UNION ALL
SELECT 'year', NULL, NULL, year, CAST(sum(net) AS DECIMAL(38,2)), CAST(count(DISTINCT order_id) AS BIGINT)
FROM x GROUP BY year
UNION ALL
SELECT 'total', NULL, NULL, NULL, CAST(sum(net) AS DECIMAL(38,2)), CAST(count(DISTINCT order_id) AS BIGINT) FROM x
