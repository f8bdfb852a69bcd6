-- Distinct completed orders containing each product.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id)
SELECT product_id, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders
FROM nl WHERE product_id IS NOT NULL GROUP BY product_id
