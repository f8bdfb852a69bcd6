-- The 20 most frequent completed product pairs with names, categories and confidence of A -> B.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS frequency
          FROM nl a JOIN nl b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY 1, 2 HAVING count(*) >= 10 ORDER BY frequency DESC, product_a, product_b LIMIT 20),
oc AS (SELECT product_id, count(DISTINCT order_id) AS n FROM nl GROUP BY product_id)
SELECT pairs.product_a, pa.product_name AS product_a_name, pa.category AS product_a_category,
       pairs.product_b, pb.product_name AS product_b_name, pb.category AS product_b_category,
       CAST(pairs.frequency AS BIGINT) AS times_bought_together,
       CAST((CAST(CASE WHEN CAST((oc.n) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((pairs.frequency) * 100 AS HUGEINT)) * sign(CAST((oc.n) * 100 AS HUGEINT)) * ((2 * abs(CAST((pairs.frequency) * 100 AS HUGEINT)) * 10000 + abs(CAST((oc.n) * 100 AS HUGEINT))) // (2 * abs(CAST((oc.n) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS lift_percentage
FROM pairs LEFT JOIN products pa ON pairs.product_a = pa.product_id
LEFT JOIN products pb ON pairs.product_b = pb.product_id
LEFT JOIN oc ON pairs.product_a = oc.product_id
