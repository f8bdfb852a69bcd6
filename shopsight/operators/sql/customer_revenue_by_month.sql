-- Net revenue of each buyer per calendar month, with cohort and period number.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
f AS (SELECT customer_id, min(order_date) AS first_order_date FROM co
      WHERE customer_id IS NOT NULL GROUP BY customer_id),
crm AS (
  SELECT nl.customer_id, strftime(f.first_order_date, '%Y-%m') AS cohort_month,
         strftime(nl.order_date, '%Y-%m') AS revenue_month,
         CAST((year(min(nl.order_date)) * 12 + month(min(nl.order_date)))
              - (year(f.first_order_date) * 12 + month(f.first_order_date)) AS INTEGER)
           AS period_number,
         sum(nl.net) AS revenue
  FROM nl JOIN f ON nl.customer_id = f.customer_id
  WHERE nl.order_date IS NOT NULL AND f.first_order_date IS NOT NULL
  GROUP BY nl.customer_id, f.first_order_date, strftime(nl.order_date, '%Y-%m'))
SELECT customer_id, cohort_month, revenue_month, period_number,
       CAST(revenue AS DECIMAL(38,2)) AS revenue
FROM crm
