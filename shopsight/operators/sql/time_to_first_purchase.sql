-- Customers bucketed by days from registration to their first order of any status.
WITH f AS (SELECT customer_id, min(order_date) AS first_order FROM order_headers
           WHERE order_date IS NOT NULL GROUP BY customer_id),
b AS (
  SELECT CASE WHEN f.first_order - c.registration_date = 0 THEN 'Same Day'
              WHEN f.first_order - c.registration_date <= 7 THEN '1 Week'
              WHEN f.first_order - c.registration_date <= 30 THEN '1 Month'
              WHEN f.first_order - c.registration_date <= 90 THEN '3 Months'
              ELSE 'More than 3 Months' END AS bucket
  FROM customers c JOIN f ON c.customer_id = f.customer_id)
SELECT bucket AS time_to_first_purchase, CAST(count(*) AS BIGINT) AS customer_count,
       CAST((CAST(CASE WHEN CAST(((SELECT count(*) FROM customers)) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((count(*)) * 100 AS HUGEINT)) * sign(CAST(((SELECT count(*) FROM customers)) * 100 AS HUGEINT)) * ((2 * abs(CAST((count(*)) * 100 AS HUGEINT)) * 10000 + abs(CAST(((SELECT count(*) FROM customers)) * 100 AS HUGEINT))) // (2 * abs(CAST(((SELECT count(*) FROM customers)) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS percentage
FROM b GROUP BY bucket
