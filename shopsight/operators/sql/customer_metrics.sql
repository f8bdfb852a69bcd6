-- Recency, frequency and spend of every customer as of 2025-09-30.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
o AS (SELECT customer_id, count(*) AS frequency, min(order_date) AS first_order_date,
             max(order_date) AS last_order_date
      FROM co WHERE customer_id IS NOT NULL GROUP BY customer_id),
s AS (SELECT customer_id, sum(net) AS monetary, sum(net) AS s, count(net) AS n
      FROM nl WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.email, c.first_name, c.last_name, c.registration_date,
       CAST(DATE '2025-09-30' - o.last_order_date AS INTEGER) AS recency_days,
       CAST(coalesce(o.frequency, 0) AS BIGINT) AS frequency,
       CAST(coalesce(s.monetary, 0) AS DECIMAL(38,2)) AS monetary_value,
       CAST(coalesce((CAST(CASE WHEN CAST((s.n) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((s.s) * 100 AS HUGEINT)) * sign(CAST((s.n) * 100 AS HUGEINT)) * ((2 * abs(CAST((s.s) * 100 AS HUGEINT)) * 1000000 + abs(CAST((s.n) * 100 AS HUGEINT))) // (2 * abs(CAST((s.n) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.000001), 0) AS DECIMAL(38,6)) AS avg_order_value,
       o.first_order_date, o.last_order_date
FROM customers c LEFT JOIN o ON c.customer_id = o.customer_id
LEFT JOIN s ON c.customer_id = s.customer_id
