-- Share of each month's first-time buyers with another completed order within 90 days,
-- for months whose buyers have all had their 90 days by 2025-09-30.
WITH o AS (SELECT customer_id, order_date FROM order_headers
           WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(order_date) AS first_order_date FROM o GROUP BY customer_id
      HAVING last_day(min(order_date)) + 90 <= DATE '2025-09-30'),
e AS (SELECT f.customer_id, f.first_order_date, count(*) AS early
      FROM f JOIN o ON f.customer_id = o.customer_id AND o.order_date <= f.first_order_date + 90
      GROUP BY 1, 2)
SELECT strftime(first_order_date, '%Y-%m') AS cohort_month, CAST(count(*) AS BIGINT) AS new_buyers,
       CAST(count(*) FILTER (WHERE early >= 2) AS BIGINT) AS repeat_buyers,
       CAST((CAST(CASE WHEN CAST((count(*)) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((count(*) FILTER (WHERE early >= 2)) * 100 AS HUGEINT)) * sign(CAST((count(*)) * 100 AS HUGEINT)) * ((2 * abs(CAST((count(*) FILTER (WHERE early >= 2)) * 100 AS HUGEINT)) * 10000 + abs(CAST((count(*)) * 100 AS HUGEINT))) // (2 * abs(CAST((count(*)) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS repeat_rate_pct
FROM e GROUP BY 1
