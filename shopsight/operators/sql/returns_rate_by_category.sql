-- Share of sold units per category whose order was returned.
WITH lines AS (SELECT DISTINCT * FROM order_items),
x AS (SELECT p.category, l.quantity, h.order_status
      FROM lines l JOIN order_headers h ON l.order_id = h.order_id JOIN products p ON l.product_id = p.product_id
      WHERE h.order_status IN ('Completed', 'Returned')),
g AS (SELECT category, sum(quantity) AS sold, coalesce(sum(quantity) FILTER (WHERE order_status = 'Returned'), 0) AS ret
      FROM x GROUP BY category)
SELECT category, CAST(sold AS BIGINT) AS units_sold, CAST(ret AS BIGINT) AS units_returned,
       CAST((CAST(CASE WHEN CAST((sold) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((ret) * 100 AS HUGEINT)) * sign(CAST((sold) * 100 AS HUGEINT)) * ((2 * abs(CAST((ret) * 100 AS HUGEINT)) * 10000 + abs(CAST((sold) * 100 AS HUGEINT))) // (2 * abs(CAST((sold) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS return_rate_pct
FROM g
