-- Customers split by completed spend into high, low/medium and inactive.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
o AS (SELECT customer_id, count(*) AS frequency, min(order_date) AS first_order_date,
             max(order_date) AS last_order_date
      FROM co WHERE customer_id IS NOT NULL GROUP BY customer_id),
s AS (SELECT customer_id, sum(net) AS monetary, count(net) AS n
      FROM nl WHERE customer_id IS NOT NULL GROUP BY customer_id),
x AS (SELECT CASE WHEN coalesce(o.frequency, 0) = 0 THEN 'Inactive' WHEN s.monetary > 500 THEN 'High Value'
                  ELSE 'Low/Medium Value' END AS customer_segment, s.monetary
      FROM customers c LEFT JOIN o ON c.customer_id = o.customer_id LEFT JOIN s ON c.customer_id = s.customer_id)
SELECT customer_segment, CAST(count(*) AS BIGINT) AS customer_count,
       CAST(sum(monetary) AS DECIMAL(38,2)) AS total_revenue
FROM x GROUP BY 1
