-- Lifetime orders, revenue, mean line value and lifespan of customers with a completed order.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
o AS (SELECT customer_id, count(*) AS frequency, min(order_date) AS first_order_date,
             max(order_date) AS last_order_date
      FROM co WHERE customer_id IS NOT NULL GROUP BY customer_id),
s AS (SELECT customer_id, sum(net) AS monetary, count(net) AS n
      FROM nl WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.registration_date, CAST(o.frequency AS BIGINT) AS total_orders,
       CAST(s.monetary AS DECIMAL(38,2)) AS total_revenue,
       CAST((CAST(CASE WHEN CAST((s.n) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((s.monetary) * 100 AS HUGEINT)) * sign(CAST((s.n) * 100 AS HUGEINT)) * ((2 * abs(CAST((s.monetary) * 100 AS HUGEINT)) * 1000000 + abs(CAST((s.n) * 100 AS HUGEINT))) // (2 * abs(CAST((s.n) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.000001) AS DECIMAL(38,6)) AS avg_order_value,
       CAST(o.last_order_date - o.first_order_date + 1 AS INTEGER) AS customer_lifespan_days,
       o.first_order_date, o.last_order_date
FROM customers c JOIN o ON c.customer_id = o.customer_id
LEFT JOIN s ON c.customer_id = s.customer_id
