-- Four headline figures as formatted text.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
ot AS (SELECT order_id, order_date, sum(net) AS total FROM nl GROUP BY order_id, order_date),
r AS (SELECT coalesce(sum(total), 0) AS revenue, count(total) AS n FROM ot)
SELECT 'Total Revenue' AS metric, '$' || format('{:,.2f}', round(revenue, 2)) AS value FROM r
UNION ALL
SELECT 'Total Orders', format('{:,d}', count(*)) FROM co
UNION ALL
SELECT 'Total Customers', format('{:,d}', count(*)) FROM customers
UNION ALL
SELECT 'Average Order Value', '$' || format('{:,.2f}', coalesce((CAST(CASE WHEN CAST((n) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((revenue) * 100 AS HUGEINT)) * sign(CAST((n) * 100 AS HUGEINT)) * ((2 * abs(CAST((revenue) * 100 AS HUGEINT)) * 100 + abs(CAST((n) * 100 AS HUGEINT))) // (2 * abs(CAST((n) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01), 0)) FROM r
