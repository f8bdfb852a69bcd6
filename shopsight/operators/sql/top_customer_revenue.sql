-- Net revenue of the top fifth of customers with completed lines.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
s AS (SELECT customer_id, sum(net) AS spend FROM nl WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT spend, row_number() OVER (ORDER BY spend DESC NULLS LAST, customer_id) AS pos,
             count(*) OVER () AS n FROM s)
SELECT CAST(sum(spend) AS DECIMAL(38,2)) AS top_20_percent_revenue
FROM r WHERE pos <= ceil(n * 0.2)
