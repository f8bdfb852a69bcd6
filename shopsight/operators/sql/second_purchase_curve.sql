WITH orders AS (
  SELECT customer_id, order_date,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS k
  FROM order_headers
  WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date <= DATE '2025-09-30'
),
waits AS (
  SELECT customer_id, max(k) FILTER (WHERE k = 2) IS NOT NULL AS finished,
         CAST(coalesce(max(order_date) FILTER (WHERE k = 2), DATE '2025-09-30')
              - min(order_date) AS INTEGER) AS days
  FROM orders GROUP BY customer_id
),
steps AS (
  SELECT days, count(*) FILTER (WHERE finished) AS returned,
         sum(count(*)) OVER (ORDER BY days DESC) AS at_risk
  FROM waits GROUP BY days
)
SELECT days, CAST(at_risk AS BIGINT) AS at_risk, returned,
       1 - (SELECT product(1 - s.returned / s.at_risk) FROM steps s WHERE s.days <= steps.days)
         AS returned_share
FROM steps WHERE returned > 0
