-- Days between consecutive completed orders of each customer with at least two.
WITH o AS (SELECT customer_id, order_id, order_date FROM order_headers
           WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT customer_id, order_date,
             order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS gap,
             row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS from_end
      FROM o)
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders, CAST(avg(gap) AS DOUBLE) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days,
       CAST(max(gap) FILTER (WHERE from_end = 1) AS INTEGER) AS last_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
