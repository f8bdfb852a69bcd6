-- Product-to-product rules from completed baskets (together >= 20, confidence >= 0.1).
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
items AS (SELECT DISTINCT order_id, product_id FROM nl WHERE product_id IS NOT NULL),
nb AS (SELECT count(DISTINCT order_id) AS n FROM nl),
cnt AS (SELECT product_id, count(*) AS baskets FROM items GROUP BY product_id),
pairs AS (SELECT a.product_id AS antecedent, b.product_id AS consequent, count(*) AS together
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
          GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.antecedent, p.consequent, CAST(p.together AS BIGINT) AS together,
       CAST(p.together AS DOUBLE) / nb.n AS support,
       CAST(p.together AS DOUBLE) / ca.baskets AS confidence,
       (CAST(p.together AS DOUBLE) / ca.baskets) / (CAST(cc.baskets AS DOUBLE) / nb.n) AS lift
FROM pairs p JOIN cnt ca ON p.antecedent = ca.product_id JOIN cnt cc ON p.consequent = cc.product_id, nb
WHERE CAST(p.together AS DOUBLE) / ca.baskets >= 0.1
