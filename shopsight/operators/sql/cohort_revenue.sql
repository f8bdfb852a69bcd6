-- Net revenue per cohort and months since first purchase, with cumulative revenue.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
f AS (SELECT customer_id, min(order_date) AS first_order_date FROM co
      WHERE customer_id IS NOT NULL GROUP BY customer_id),
x AS (SELECT nl.customer_id, strftime(f.first_order_date, '%Y-%m') AS cohort_month,
             CAST((year(nl.order_date) * 12 + month(nl.order_date))
                  - (year(f.first_order_date) * 12 + month(f.first_order_date)) AS INTEGER) AS period_number,
             nl.net
      FROM nl JOIN f ON nl.customer_id = f.customer_id
      WHERE nl.order_date IS NOT NULL AND f.first_order_date IS NOT NULL),
g AS (SELECT cohort_month, period_number, count(DISTINCT customer_id) AS active, sum(net) AS revenue
      FROM x GROUP BY 1, 2)
SELECT cohort_month, period_number AS months_after_first_order, CAST(active AS BIGINT) AS active_customers,
       CAST(revenue AS DECIMAL(38,2)) AS total_revenue,
       CAST((CAST(CASE WHEN CAST((active) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((revenue) * 100 AS HUGEINT)) * sign(CAST((active) * 100 AS HUGEINT)) * ((2 * abs(CAST((revenue) * 100 AS HUGEINT)) * 100 + abs(CAST((active) * 100 AS HUGEINT))) // (2 * abs(CAST((active) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS avg_revenue_per_customer,
       CAST(sum(revenue) OVER (PARTITION BY cohort_month ORDER BY period_number
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_revenue
FROM g
