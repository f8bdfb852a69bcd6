-- Completed revenue per month, and what remains after goods, shipping and acquisition.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, strftime(order_date, '%Y-%m') AS month, shipping_cost FROM order_headers WHERE order_status = 'Completed'),
s AS (SELECT co.month, sum(l.quantity * l.unit_price - l.discount_amount) AS revenue,
             sum((l.unit_price - p.cost_price) * l.quantity - l.discount_amount) AS gross
      FROM lines l JOIN co ON l.order_id = co.order_id LEFT JOIN products p ON l.product_id = p.product_id GROUP BY co.month),
h AS (SELECT month, sum(shipping_cost) AS shipping FROM co GROUP BY month),
a AS (SELECT strftime(acquisition_date, '%Y-%m') AS month, sum(acquisition_cost) AS cost FROM customer_acquisition GROUP BY 1),
m AS (SELECT month FROM h UNION SELECT month FROM a),
r AS (SELECT m.month, coalesce(revenue, 0) AS revenue, coalesce(gross, 0) AS gross, coalesce(shipping, 0) AS shipping, coalesce(cost, 0) AS cost
      FROM m LEFT JOIN s ON m.month IS NOT DISTINCT FROM s.month LEFT JOIN h ON m.month IS NOT DISTINCT FROM h.month
      LEFT JOIN a ON m.month IS NOT DISTINCT FROM a.month)
SELECT month, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(gross AS DECIMAL(38,2)) AS gross_profit,
       CAST(shipping AS DECIMAL(38,2)) AS shipping_cost, CAST(cost AS DECIMAL(38,2)) AS acquisition_cost,
       CAST(gross - shipping - cost AS DECIMAL(38,2)) AS contribution
FROM r
