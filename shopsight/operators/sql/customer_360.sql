-- One profile row per customer: spend, RFM segment, cohort, lifespan and churn flag (2025-09-30).
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
o AS (SELECT customer_id, count(*) AS frequency, min(order_date) AS first_order_date,
             max(order_date) AS last_order_date
      FROM co WHERE customer_id IS NOT NULL GROUP BY customer_id),
s AS (SELECT customer_id, sum(net) AS monetary FROM nl WHERE customer_id IS NOT NULL GROUP BY customer_id),
base AS (SELECT c.customer_id, CAST(DATE '2025-09-30' - o.last_order_date AS INTEGER) AS recency_days,
                o.frequency, s.monetary AS monetary_value
         FROM customers c JOIN o ON c.customer_id = o.customer_id JOIN s ON c.customer_id = s.customer_id
         WHERE s.monetary > 0),
t AS (SELECT customer_id,
             6 - ntile(5) OVER (ORDER BY recency_days ASC NULLS FIRST, customer_id) AS r,
             6 - ntile(5) OVER (ORDER BY frequency DESC NULLS LAST, customer_id) AS f,
             6 - ntile(5) OVER (ORDER BY monetary_value DESC NULLS LAST, customer_id) AS m
      FROM base),
seg AS (SELECT customer_id,
          CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
            WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Loyal Customers'
            WHEN r >= 4 AND f <= 2 AND m <= 2 THEN 'New Customers'
            WHEN r >= 3 AND f <= 2 AND m <= 3 THEN 'Potential Loyalists'
            WHEN r <= 2 AND f >= 3 AND m >= 3 THEN 'At Risk'
            WHEN r <= 2 AND f <= 2 AND m >= 3 THEN 'Cannot Lose Them'
            WHEN r >= 3 AND f >= 3 AND m <= 2 THEN 'Need Attention'
            WHEN r <= 2 AND f <= 2 AND m <= 2 THEN 'Lost Customers'
            ELSE 'Others' END AS customer_segment FROM t)
SELECT c.customer_id, CAST(coalesce(o.frequency, 0) AS BIGINT) AS frequency,
       CAST(coalesce(s.monetary, 0) AS DECIMAL(38,2)) AS monetary_value,
       CAST(DATE '2025-09-30' - o.last_order_date AS INTEGER) AS recency_days,
       seg.customer_segment, strftime(o.first_order_date, '%Y-%m') AS cohort_month,
       CAST(o.last_order_date - o.first_order_date + 1 AS INTEGER) AS customer_lifespan_days,
       CASE WHEN o.last_order_date IS NULL THEN NULL ELSE DATE '2025-09-30' - o.last_order_date > 180 END AS churn_risk
FROM customers c LEFT JOIN o ON c.customer_id = o.customer_id LEFT JOIN s ON c.customer_id = s.customer_id
LEFT JOIN seg ON c.customer_id = seg.customer_id
