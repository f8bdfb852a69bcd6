-- Shipping cost of completed orders as a share of their net revenue, per month and state.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
ot AS (SELECT order_id, sum(net) AS total FROM nl GROUP BY order_id),
o AS (SELECT h.order_date, c.state, h.shipping_cost, ot.total
      FROM order_headers h LEFT JOIN ot ON h.order_id = ot.order_id
      LEFT JOIN customers c ON h.customer_id = c.customer_id
      WHERE h.order_status = 'Completed' AND h.order_date IS NOT NULL)
SELECT strftime(order_date, '%Y-%m') AS month, state, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(shipping_cost) AS DECIMAL(38,2)) AS shipping_cost, CAST(sum(total) AS DECIMAL(38,2)) AS revenue,
       CAST((CAST(CASE WHEN CAST((sum(total)) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((sum(shipping_cost)) * 100 AS HUGEINT)) * sign(CAST((sum(total)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(shipping_cost)) * 100 AS HUGEINT)) * 10000 + abs(CAST((sum(total)) * 100 AS HUGEINT))) // (2 * abs(CAST((sum(total)) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS shipping_share_pct
FROM o GROUP BY 1, 2
