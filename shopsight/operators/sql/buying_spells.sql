WITH orders AS (
  SELECT order_id, customer_id, order_date,
         order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS gap
  FROM order_headers
  WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
spells AS (
  SELECT *, count(*) FILTER (WHERE gap > 30)
            OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS spell
  FROM orders
),
revenue AS (
  SELECT order_id, sum(quantity * unit_price - discount_amount) AS revenue
  FROM (SELECT DISTINCT ON (order_item_id) * FROM order_items) GROUP BY order_id
)
SELECT customer_id, min(order_date) AS first_date, max(order_date) AS last_date, count(*) AS orders,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38, 2)) AS revenue
FROM spells LEFT JOIN revenue USING (order_id) GROUP BY customer_id, spell
