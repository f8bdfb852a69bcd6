-- Size, share, averages and revenue of each RFM segment as of 2025-09-30.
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
  FROM base),
sc AS (SELECT *, 6 - rt AS r, 6 - ft AS f, 6 - mt AS m FROM tiles),
seg AS (SELECT *, CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
            WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Loyal Customers'
            WHEN r >= 4 AND f <= 2 AND m <= 2 THEN 'New Customers'
            WHEN r >= 3 AND f <= 2 AND m <= 3 THEN 'Potential Loyalists'
            WHEN r <= 2 AND f >= 3 AND m >= 3 THEN 'At Risk'
            WHEN r <= 2 AND f <= 2 AND m >= 3 THEN 'Cannot Lose Them'
            WHEN r >= 3 AND f >= 3 AND m <= 2 THEN 'Need Attention'
            WHEN r <= 2 AND f <= 2 AND m <= 2 THEN 'Lost Customers'
            ELSE 'Others' END AS customer_segment FROM sc)
SELECT customer_segment, CAST(count(*) AS BIGINT) AS customer_count,
       CAST((CAST(CASE WHEN CAST(((SELECT count(*) FROM base)) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((count(*)) * 100 AS HUGEINT)) * sign(CAST(((SELECT count(*) FROM base)) * 100 AS HUGEINT)) * ((2 * abs(CAST((count(*)) * 100 AS HUGEINT)) * 10000 + abs(CAST(((SELECT count(*) FROM base)) * 100 AS HUGEINT))) // (2 * abs(CAST(((SELECT count(*) FROM base)) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS percentage,
       CAST(avg(recency_days) AS DOUBLE) AS avg_recency, CAST(avg(frequency) AS DOUBLE) AS avg_frequency,
       CAST(avg(monetary_value) AS DOUBLE) AS avg_monetary_value,
       CAST(sum(monetary_value) AS DECIMAL(38,2)) AS total_revenue,
       CAST(avg(line_mean) AS DOUBLE) AS avg_order_value
FROM seg GROUP BY customer_segment
