-- Profit, revenue and margin per category over completed lines.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
g AS (SELECT p.category, sum((nl.unit_price - p.cost_price) * nl.quantity - nl.discount_amount) AS profit,
             sum(nl.net) AS revenue
      FROM nl JOIN products p ON nl.product_id = p.product_id GROUP BY p.category)
SELECT category, CAST(profit AS DECIMAL(38,2)) AS profit, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST((CAST(CASE WHEN CAST((revenue) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((profit) * 100 AS HUGEINT)) * sign(CAST((revenue) * 100 AS HUGEINT)) * ((2 * abs(CAST((profit) * 100 AS HUGEINT)) * 10000 + abs(CAST((revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((revenue) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS profit_margin
FROM g
