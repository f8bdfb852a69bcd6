WITH completed AS (
  SELECT order_id, CAST(min(event_time) AS DATE) AS completed_date
  FROM order_status_log WHERE order_status = 'Completed' GROUP BY order_id
),
revenue AS (
  SELECT order_id, sum(quantity * unit_price - discount_amount) AS revenue
  FROM (SELECT DISTINCT ON (order_item_id) * FROM order_items) GROUP BY order_id
)
SELECT completed_date, count(*) AS orders,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38, 2)) AS revenue
FROM completed LEFT JOIN revenue USING (order_id) GROUP BY completed_date
