-- Customers whose last completed order is more than 180 days before 2025-09-30.
WITH l AS (SELECT customer_id, max(order_date) AS last_order FROM order_headers
           WHERE order_status = 'Completed' AND customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(count(*) AS BIGINT) AS high_churn_risk_customers
FROM l WHERE DATE '2025-09-30' - last_order > 180
  AND customer_id IN (SELECT customer_id FROM customers)
