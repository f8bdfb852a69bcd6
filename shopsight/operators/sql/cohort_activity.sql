-- Distinct active buyers per cohort month and period.
WITH o AS (SELECT order_id, customer_id, order_date FROM order_headers
      WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(order_date) AS first_order_date FROM o GROUP BY customer_id),
act AS (
  SELECT o.order_id, o.customer_id, strftime(f.first_order_date, '%Y-%m') AS cohort_month,
         f.first_order_date, strftime(o.order_date, '%Y-%m') AS activity_month,
         CAST((year(o.order_date) * 12 + month(o.order_date))
              - (year(f.first_order_date) * 12 + month(f.first_order_date)) AS INTEGER)
           AS period_number
  FROM o JOIN f ON o.customer_id = f.customer_id)
SELECT cohort_month, period_number, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers_active
FROM act GROUP BY cohort_month, period_number
