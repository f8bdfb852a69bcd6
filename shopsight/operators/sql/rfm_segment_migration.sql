-- Customers per pair of RFM segments held on 2024-09-30 and 2025-09-30.
WITH days(as_of) AS (VALUES (DATE '2024-09-30'), (DATE '2025-09-30')),
lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT d.as_of, o.order_id, o.customer_id, o.order_date
       FROM order_headers o JOIN days d ON o.order_date <= d.as_of WHERE o.order_status = 'Completed'),
o AS (SELECT as_of, customer_id, count(*) AS frequency, max(order_date) AS last_date FROM co GROUP BY ALL),
s AS (SELECT as_of, customer_id, sum(quantity * unit_price - discount_amount) AS spend
      FROM lines JOIN co USING (order_id) GROUP BY ALL),
tiles AS (SELECT as_of, customer_id,
                 6 - ntile(5) OVER (PARTITION BY as_of ORDER BY last_date DESC, customer_id) AS r,
                 6 - ntile(5) OVER (PARTITION BY as_of ORDER BY frequency DESC, customer_id) AS f,
                 6 - ntile(5) OVER (PARTITION BY as_of ORDER BY spend DESC, customer_id) AS m
          FROM o JOIN s USING (as_of, customer_id) JOIN customers USING (customer_id) WHERE spend > 0),
seg AS (SELECT as_of, customer_id,
               CASE WHEN least(r, f, m) >= 4 THEN 'Champions'
                    WHEN least(r, f, m) >= 3 THEN 'Loyal Customers'
                    WHEN r >= 4 AND greatest(f, m) <= 2 THEN 'New Customers'
                    WHEN r >= 3 AND f <= 2 AND m <= 3 THEN 'Potential Loyalists'
                    WHEN r <= 2 AND least(f, m) >= 3 THEN 'At Risk'
                    WHEN greatest(r, f) <= 2 AND m >= 3 THEN 'Cannot Lose Them'
                    WHEN least(r, f) >= 3 AND m <= 2 THEN 'Need Attention'
                    WHEN greatest(r, f, m) <= 2 THEN 'Lost Customers' ELSE 'Others' END AS segment
        FROM tiles),
pairs AS (SELECT a.segment AS from_segment, b.segment AS to_segment, count(*) AS customers
          FROM (SELECT * FROM seg WHERE as_of = DATE '2024-09-30') a
          FULL JOIN (SELECT * FROM seg WHERE as_of = DATE '2025-09-30') b ON a.customer_id = b.customer_id GROUP BY ALL)
SELECT from_segment, to_segment, CAST(customers AS BIGINT) AS customers,
       CAST(CAST((20000 * customers + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS share_pct
FROM (SELECT *, CAST(sum(customers) OVER (PARTITION BY from_segment) AS BIGINT) AS total FROM pairs)
