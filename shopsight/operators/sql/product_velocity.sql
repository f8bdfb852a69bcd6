-- Units and revenue per day since launch for every product (as of 2025-09-30), quintile and class.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
s AS (SELECT product_id, sum(quantity) AS units, sum(net) AS revenue FROM nl
      WHERE product_id IS NOT NULL GROUP BY product_id),
b AS (
  SELECT p.product_id, p.product_name, p.category,
         CAST(DATE '2025-09-30' - CAST(p.created_at AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS days_since_launch,
         coalesce(s.units, 0) AS units, coalesce(s.revenue, 0) AS revenue
  FROM products p LEFT JOIN s ON p.product_id = s.product_id),
r AS (SELECT *, CASE WHEN days_since_launch IS NOT NULL THEN greatest(days_since_launch, 1) END AS d FROM b)
SELECT product_id, product_name, category, days_since_launch, CAST(units AS BIGINT) AS total_units_sold,
       CAST(revenue AS DECIMAL(38,2)) AS total_revenue,
       CAST((CAST(CASE WHEN CAST((d) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((units) * 100 AS HUGEINT)) * sign(CAST((d) * 100 AS HUGEINT)) * ((2 * abs(CAST((units) * 100 AS HUGEINT)) * 100 + abs(CAST((d) * 100 AS HUGEINT))) // (2 * abs(CAST((d) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS units_per_day,
       CAST((CAST(CASE WHEN CAST((d) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((revenue) * 100 AS HUGEINT)) * sign(CAST((d) * 100 AS HUGEINT)) * ((2 * abs(CAST((revenue) * 100 AS HUGEINT)) * 100 + abs(CAST((d) * 100 AS HUGEINT))) // (2 * abs(CAST((d) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS revenue_per_day,
       CAST(ntile(5) OVER (ORDER BY units / d DESC NULLS LAST, product_id) AS INTEGER) AS velocity_quintile,
       CASE WHEN units = 0 THEN 'No Sales' WHEN units >= 5 * d THEN 'High Velocity'
            WHEN units >= d THEN 'Medium Velocity' ELSE 'Low Velocity' END AS velocity_category
FROM r
