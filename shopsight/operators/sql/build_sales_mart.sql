-- Accepted order lines with current order status, surviving customer, category, revenue and profit.
WITH c AS (SELECT customer_id, state, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email FROM customers),
g AS (SELECT *, CASE WHEN email IS NULL THEN customer_id ELSE min(customer_id) OVER (PARTITION BY email) END AS survivor FROM c),
st AS (SELECT survivor, arg_min(state, customer_id) AS state FROM g GROUP BY survivor),
ev AS (SELECT order_id, order_status, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC,
                 CASE order_status WHEN 'Shipped' THEN 1 WHEN 'Completed' THEN 2 WHEN 'Cancelled' THEN 2
                                   WHEN 'Returned' THEN 3 ELSE 0 END DESC, event_id DESC) AS rn FROM order_status_log)
SELECT l.order_item_id, l.order_id, coalesce(g.survivor, h.customer_id) AS customer_id, l.product_id, h.order_date,
       CASE WHEN ev.order_id IS NULL THEN h.order_status ELSE ev.order_status END AS order_status,
       st.state, p.category, l.quantity,
       CAST(l.quantity * l.unit_price - l.discount_amount AS DECIMAL(38,2)) AS net_revenue,
       CAST((l.unit_price - p.cost_price) * l.quantity - l.discount_amount AS DECIMAL(38,2)) AS profit
FROM (SELECT DISTINCT * FROM order_items) l JOIN order_headers h ON l.order_id = h.order_id
JOIN products p ON l.product_id = p.product_id
LEFT JOIN g ON h.customer_id = g.customer_id LEFT JOIN st ON g.survivor = st.survivor
LEFT JOIN (SELECT * FROM ev WHERE rn = 1) ev ON l.order_id = ev.order_id
WHERE l.quantity >= 1 AND l.unit_price IS NOT NULL
