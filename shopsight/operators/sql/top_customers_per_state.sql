-- The three highest-spending customers in each state.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
s AS (SELECT customer_id, sum(net) AS spend FROM nl WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT c.state, c.customer_id, s.spend,
             row_number() OVER (PARTITION BY c.state ORDER BY s.spend DESC, c.customer_id) AS rn
      FROM customers c JOIN s ON c.customer_id = s.customer_id WHERE s.spend > 0)
SELECT state, CAST(rn AS INTEGER) AS rank_in_state, customer_id, CAST(spend AS DECIMAL(38,2)) AS spend
FROM r WHERE rn <= 3
