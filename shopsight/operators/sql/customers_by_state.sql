-- Top ten states by customers, with share of all customers and mean stored lifetime value.
WITH s AS (
  SELECT state, count(*) AS customer_count, sum(customer_lifetime_value) AS clv,
         count(customer_lifetime_value) AS clv_n
  FROM customers GROUP BY state)
SELECT state, CAST(customer_count AS BIGINT) AS customer_count,
       CAST((CAST(CASE WHEN CAST(((SELECT count(*) FROM customers)) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((customer_count) * 100 AS HUGEINT)) * sign(CAST(((SELECT count(*) FROM customers)) * 100 AS HUGEINT)) * ((2 * abs(CAST((customer_count) * 100 AS HUGEINT)) * 10000 + abs(CAST(((SELECT count(*) FROM customers)) * 100 AS HUGEINT))) // (2 * abs(CAST(((SELECT count(*) FROM customers)) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS percentage,
       CAST((CAST(CASE WHEN CAST((clv_n) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((clv) * 100 AS HUGEINT)) * sign(CAST((clv_n) * 100 AS HUGEINT)) * ((2 * abs(CAST((clv) * 100 AS HUGEINT)) * 100 + abs(CAST((clv_n) * 100 AS HUGEINT))) // (2 * abs(CAST((clv_n) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS avg_clv
FROM s ORDER BY customer_count DESC, state ASC NULLS LAST LIMIT 10
