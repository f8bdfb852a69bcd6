-- List-price value of product pairs bought together at least 5 times in orders of any status.
WITH lines AS (SELECT DISTINCT * FROM order_items),
al AS (SELECT l.order_id, l.product_id FROM lines l JOIN order_headers h ON l.order_id = h.order_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS frequency
          FROM al a JOIN al b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT CAST(sum(pairs.frequency * (pa.list_price + pb.list_price)) AS DECIMAL(38,2)) AS potential_cross_sell_revenue
FROM pairs LEFT JOIN products pa ON pairs.product_a = pa.product_id
LEFT JOIN products pb ON pairs.product_b = pb.product_id
