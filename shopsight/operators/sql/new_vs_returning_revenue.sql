-- Completed orders and net revenue per order month, split into customers' first and repeat orders.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
ot AS (SELECT l.order_id, sum(l.quantity * l.unit_price - l.discount_amount) AS total
       FROM lines l JOIN co ON l.order_id = co.order_id GROUP BY l.order_id),
o AS (SELECT order_id, customer_id, order_date FROM co
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT order_id FROM (SELECT order_id, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY order_date, order_id) AS rn FROM o) WHERE rn = 1),
r AS (SELECT strftime(o.order_date, '%Y-%m') AS month, f.order_id IS NOT NULL AS is_first, ot.total
      FROM o LEFT JOIN f ON o.order_id = f.order_id LEFT JOIN ot ON o.order_id = ot.order_id),
m AS (SELECT month, count(*) FILTER (WHERE is_first) AS fo,
             coalesce(sum(total) FILTER (WHERE is_first), 0) AS fr,
             count(*) FILTER (WHERE NOT is_first) AS ro,
             coalesce(sum(total) FILTER (WHERE NOT is_first), 0) AS rr
      FROM r GROUP BY month)
SELECT month, CAST(fo AS BIGINT) AS first_orders, CAST(fr AS DECIMAL(38,2)) AS first_order_revenue,
       CAST(ro AS BIGINT) AS repeat_orders, CAST(rr AS DECIMAL(38,2)) AS repeat_order_revenue,
       CAST((CAST(CASE WHEN CAST((fr + rr) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST(rr * 100 AS HUGEINT)) * sign(CAST((fr + rr) * 100 AS HUGEINT)) * ((2 * abs(CAST(rr * 100 AS HUGEINT)) * 10000 + abs(CAST((fr + rr) * 100 AS HUGEINT))) // (2 * abs(CAST((fr + rr) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS repeat_revenue_share_pct
FROM m
