-- Each buyer's first completed order date and cohort month.
SELECT customer_id, min(order_date) AS first_order_date,
       strftime(min(order_date), '%Y-%m') AS cohort_month
FROM order_headers
WHERE order_status = 'Completed' AND customer_id IS NOT NULL
GROUP BY customer_id
