-- Customers, completed orders, revenue and mean line value per age group as of 2025-09-30.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
o AS (SELECT customer_id, count(*) AS orders FROM co WHERE customer_id IS NOT NULL GROUP BY customer_id),
s AS (SELECT customer_id, sum(net) AS revenue, count(net) AS n FROM nl
      WHERE customer_id IS NOT NULL GROUP BY customer_id),
a AS (
  SELECT c.customer_id,
         (20250930 - (year(c.birth_date) * 10000 + month(c.birth_date) * 100 + day(c.birth_date))) // 10000
           AS age
  FROM customers c WHERE c.birth_date IS NOT NULL),
g AS (
  SELECT CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
              WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_group,
         o.orders, s.revenue, s.n
  FROM a LEFT JOIN o ON a.customer_id = o.customer_id LEFT JOIN s ON a.customer_id = s.customer_id)
SELECT age_group, CAST(count(*) AS BIGINT) AS customers, CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST((CAST(CASE WHEN CAST((sum(n)) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((sum(revenue)) * 100 AS HUGEINT)) * sign(CAST((sum(n)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(revenue)) * 100 AS HUGEINT)) * 100 + abs(CAST((sum(n)) * 100 AS HUGEINT))) // (2 * abs(CAST((sum(n)) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS avg_order_value
FROM g GROUP BY age_group
