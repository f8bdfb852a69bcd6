-- Customers with completed orders grouped by order count, with lifetime value averages.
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
      FROM nl WHERE customer_id IS NOT NULL GROUP BY customer_id),
ltv AS (SELECT o.frequency AS total_orders, s.monetary AS total_revenue,
               (CAST(CASE WHEN CAST((s.n) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((s.monetary) * 100 AS HUGEINT)) * sign(CAST((s.n) * 100 AS HUGEINT)) * ((2 * abs(CAST((s.monetary) * 100 AS HUGEINT)) * 1000000 + abs(CAST((s.n) * 100 AS HUGEINT))) // (2 * abs(CAST((s.n) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.000001) AS aov, o.last_order_date - o.first_order_date + 1 AS lifespan
        FROM customers c JOIN o ON c.customer_id = o.customer_id LEFT JOIN s ON c.customer_id = s.customer_id)
SELECT CASE WHEN total_orders = 1 THEN 'One-time Customer' WHEN total_orders <= 3 THEN 'Low Frequency (2-3 orders)'
            WHEN total_orders <= 6 THEN 'Medium Frequency (4-6 orders)' ELSE 'High Frequency (7+ orders)' END
         AS customer_frequency_segment,
       CAST(count(*) AS BIGINT) AS customer_count, CAST(avg(total_revenue) AS DOUBLE) AS avg_ltv,
       CAST(avg(aov) AS DOUBLE) AS avg_order_value, CAST(avg(total_orders) AS DOUBLE) AS avg_order_frequency,
       CAST(avg(lifespan) AS DOUBLE) AS avg_lifespan_days,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_segment_revenue
FROM ltv GROUP BY 1
