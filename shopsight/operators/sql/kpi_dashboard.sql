-- Monthly KPIs since 2024-09-30 with growth against the previous month present.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
f AS (SELECT customer_id, min(order_date) AS first_order_date FROM co
      WHERE customer_id IS NOT NULL GROUP BY customer_id),
w AS (SELECT * FROM nl WHERE order_date >= DATE '2024-09-30'),
mm AS (
  SELECT strftime(w.order_date, '%Y-%m') AS month,
         count(DISTINCT w.customer_id) AS active_customers,
         count(DISTINCT w.order_id) AS total_orders,
         sum(w.net) AS revenue, sum(w.quantity) AS units_sold,
         count(DISTINCT CASE WHEN strftime(f.first_order_date, '%Y-%m') = strftime(w.order_date, '%Y-%m')
                             THEN w.customer_id END) AS new_customers
  FROM w LEFT JOIN f ON w.customer_id = f.customer_id
  GROUP BY 1),
g AS (SELECT *, lag(revenue) OVER (ORDER BY month) AS pr, lag(total_orders) OVER (ORDER BY month) AS po,
             lag(active_customers) OVER (ORDER BY month) AS pc FROM mm)
SELECT month, CAST(active_customers AS BIGINT) AS active_customers,
       CAST(new_customers AS BIGINT) AS new_customers, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST((CAST(CASE WHEN CAST((total_orders) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((revenue) * 100 AS HUGEINT)) * sign(CAST((total_orders) * 100 AS HUGEINT)) * ((2 * abs(CAST((revenue) * 100 AS HUGEINT)) * 100 + abs(CAST((total_orders) * 100 AS HUGEINT))) // (2 * abs(CAST((total_orders) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS avg_order_value,
       CAST(units_sold AS BIGINT) AS units_sold,
       CAST((CAST(CASE WHEN CAST((pr) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((revenue - pr) * 100 AS HUGEINT)) * sign(CAST((pr) * 100 AS HUGEINT)) * ((2 * abs(CAST((revenue - pr) * 100 AS HUGEINT)) * 10000 + abs(CAST((pr) * 100 AS HUGEINT))) // (2 * abs(CAST((pr) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS revenue_growth_pct,
       CAST((CAST(CASE WHEN CAST((po) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((total_orders - po) * 100 AS HUGEINT)) * sign(CAST((po) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_orders - po) * 100 AS HUGEINT)) * 10000 + abs(CAST((po) * 100 AS HUGEINT))) // (2 * abs(CAST((po) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS orders_growth_pct,
       CAST((CAST(CASE WHEN CAST((pc) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((active_customers - pc) * 100 AS HUGEINT)) * sign(CAST((pc) * 100 AS HUGEINT)) * ((2 * abs(CAST((active_customers - pc) * 100 AS HUGEINT)) * 10000 + abs(CAST((pc) * 100 AS HUGEINT))) // (2 * abs(CAST((pc) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS customer_growth_pct
FROM g
