-- Share of each first-purchase cohort of at least 100 buyers active in each later month.
WITH o AS (SELECT order_id, customer_id, order_date FROM order_headers
      WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(order_date) AS first_order_date FROM o GROUP BY customer_id),
act AS (
  SELECT o.customer_id, strftime(f.first_order_date, '%Y-%m') AS cohort_month,
         CAST((year(o.order_date) * 12 + month(o.order_date))
              - (year(f.first_order_date) * 12 + month(f.first_order_date)) AS INTEGER) AS period_number
  FROM o JOIN f ON o.customer_id = f.customer_id),
ca AS (SELECT cohort_month, period_number, count(DISTINCT customer_id) AS active FROM act GROUP BY 1, 2),
sz AS (SELECT cohort_month, active AS total FROM ca WHERE period_number = 0 AND active >= 100)
SELECT ca.cohort_month, CAST(sz.total AS BIGINT) AS total_customers, ca.period_number AS months_after_first_order,
       CAST(ca.active AS BIGINT) AS customers_active,
       CAST((CAST(CASE WHEN CAST((sz.total) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((ca.active) * 100 AS HUGEINT)) * sign(CAST((sz.total) * 100 AS HUGEINT)) * ((2 * abs(CAST((ca.active) * 100 AS HUGEINT)) * 10000 + abs(CAST((sz.total) * 100 AS HUGEINT))) // (2 * abs(CAST((sz.total) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS retention_percentage
FROM ca JOIN sz ON ca.cohort_month = sz.cohort_month
