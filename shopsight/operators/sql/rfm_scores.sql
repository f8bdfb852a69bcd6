-- RFM quintile scores (5 best) of paying customers as of 2025-09-30.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
o AS (SELECT customer_id, count(*) AS frequency, max(order_date) AS last_order_date
      FROM co WHERE customer_id IS NOT NULL GROUP BY customer_id),
s AS (SELECT customer_id, sum(net) AS monetary, count(net) AS n FROM nl
      WHERE customer_id IS NOT NULL GROUP BY customer_id),
base AS (
  SELECT c.customer_id, CAST(DATE '2025-09-30' - o.last_order_date AS INTEGER) AS recency_days,
         o.frequency, s.monetary AS monetary_value, (CAST(CASE WHEN CAST((s.n) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((s.monetary) * 100 AS HUGEINT)) * sign(CAST((s.n) * 100 AS HUGEINT)) * ((2 * abs(CAST((s.monetary) * 100 AS HUGEINT)) * 1000000 + abs(CAST((s.n) * 100 AS HUGEINT))) // (2 * abs(CAST((s.n) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.000001) AS line_mean
  FROM customers c JOIN o ON c.customer_id = o.customer_id JOIN s ON c.customer_id = s.customer_id
  WHERE s.monetary > 0),
tiles AS (
  SELECT *, ntile(5) OVER (ORDER BY recency_days ASC NULLS FIRST, customer_id) AS rt,
            ntile(5) OVER (ORDER BY frequency DESC NULLS LAST, customer_id) AS ft,
            ntile(5) OVER (ORDER BY monetary_value DESC NULLS LAST, customer_id) AS mt
  FROM base)
SELECT customer_id, recency_days, CAST(frequency AS BIGINT) AS frequency,
       CAST(monetary_value AS DECIMAL(38,2)) AS monetary_value,
       CAST(6 - rt AS INTEGER) AS recency_score, CAST(6 - ft AS INTEGER) AS frequency_score,
       CAST(6 - mt AS INTEGER) AS monetary_score
FROM tiles
