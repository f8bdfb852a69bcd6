-- Product figures rolled up per category, with profit margin.
WITH lines AS (SELECT DISTINCT * FROM order_items),
co AS (SELECT order_id, customer_id, order_date FROM order_headers WHERE order_status = 'Completed'),
nl AS (
  SELECT l.order_item_id, l.order_id, co.customer_id, l.product_id, co.order_date, l.quantity,
         l.unit_price, l.discount_amount, l.quantity * l.unit_price - l.discount_amount AS net
  FROM lines l JOIN co ON l.order_id = co.order_id),
agg AS (
  SELECT nl.product_id, count(DISTINCT nl.order_id) AS order_count, sum(nl.quantity) AS units_sold,
         sum(nl.net) AS total_revenue, avg(nl.unit_price) AS avg_selling_price,
         avg(CASE WHEN nl.quantity <> 0 THEN nl.net / nl.quantity - p.cost_price END) AS per_unit_net_cost,
         avg(CASE WHEN nl.quantity <> 0 THEN nl.net / nl.quantity END) AS per_unit_net,
         sum((nl.unit_price - p.cost_price) * nl.quantity - nl.discount_amount) AS total_profit,
         avg(CASE WHEN nl.unit_price <> 0 THEN nl.discount_amount * 100 / nl.unit_price END) AS disc,
         avg(CASE WHEN nl.unit_price NOT IN (0, 1) THEN nl.discount_amount * 100 / nl.unit_price END) AS disc_compat
  FROM nl JOIN products p ON nl.product_id = p.product_id GROUP BY nl.product_id),
fan AS (SELECT product_id, count(*) AS n FROM (SELECT DISTINCT order_item_id, product_id FROM order_items)
        WHERE product_id IS NOT NULL GROUP BY product_id),
pm AS (
  SELECT p.product_id, p.product_name, p.category, p.subcategory, p.brand, p.cost_price,
         CAST(coalesce(a.order_count, 0) AS BIGINT) AS order_count,
         CAST(coalesce(a.units_sold, 0) AS BIGINT) AS units_sold,
         CAST(coalesce(a.total_revenue, 0) AS DECIMAL(38,2)) AS total_revenue,
         CAST(coalesce(a.avg_selling_price, 0) AS DOUBLE) AS avg_selling_price,
         CAST(coalesce(a.per_unit_net_cost, 0) AS DOUBLE) AS avg_profit_per_unit,
         CAST(coalesce(a.total_profit, 0) AS DECIMAL(38,2)) AS total_profit,
         CAST(coalesce(round(a.disc, 2), 0) AS DECIMAL(38,2)) AS avg_discount_percent,
         coalesce(fan.n, 0) AS fan, a.per_unit_net, a.disc_compat,
         a.units_sold AS raw_units, a.total_revenue AS raw_revenue, a.total_profit AS raw_profit
  FROM products p LEFT JOIN agg a ON p.product_id = a.product_id
  LEFT JOIN fan ON p.product_id = fan.product_id),
g AS (SELECT category, count(*) AS product_count, sum(order_count) AS order_count, sum(units_sold) AS units_sold,
             sum(total_revenue) AS revenue, avg(avg_selling_price) AS avg_price, avg(cost_price) AS avg_cost,
             sum(total_profit) AS total_profit
      FROM pm GROUP BY category)
SELECT category, CAST(product_count AS BIGINT) AS product_count, CAST(order_count AS BIGINT) AS order_count,
       CAST(units_sold AS BIGINT) AS units_sold, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(avg_price AS DOUBLE) AS avg_price, CAST(avg_cost AS DOUBLE) AS avg_cost,
       CAST(total_profit AS DECIMAL(38,2)) AS total_profit,
       CAST((CAST(CASE WHEN CAST((revenue) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((total_profit) * 100 AS HUGEINT)) * sign(CAST((revenue) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_profit) * 100 AS HUGEINT)) * 10000 + abs(CAST((revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((revenue) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS profit_margin_percent
FROM g
