-- Completed orders and revenue per year and the state in which customers lived that day.
WITH total AS (SELECT order_id, sum(quantity * unit_price - discount_amount) AS revenue
               FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
o AS (SELECT * FROM order_headers WHERE order_status = 'Completed' AND order_date IS NOT NULL),
m AS (SELECT * FROM customer_moves WHERE customer_id IS NOT NULL AND moved_on IS NOT NULL),
last_move AS (SELECT o.order_id, arg_max(struct_pack(s := m.new_state), (m.moved_on, m.move_id)) AS there
              FROM o JOIN m ON o.customer_id = m.customer_id AND m.moved_on <= o.order_date GROUP BY o.order_id),
first_move AS (SELECT customer_id, arg_min(struct_pack(s := old_state), (moved_on, move_id)) AS there
               FROM m GROUP BY customer_id)
SELECT CAST(year(o.order_date) AS INTEGER) AS year,
       CASE WHEN l.order_id IS NOT NULL THEN l.there.s
            WHEN f.customer_id IS NOT NULL THEN f.there.s ELSE c.state END AS state,
       count(*) AS orders, CAST(coalesce(sum(t.revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM o LEFT JOIN last_move l ON o.order_id = l.order_id
LEFT JOIN first_move f ON o.customer_id = f.customer_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN total t ON o.order_id = t.order_id
GROUP BY 1, 2
