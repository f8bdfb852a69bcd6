-- Acquisitions, customers, cost, cost per customer and budget use for each campaign.
WITH a AS (SELECT campaign_id, count(*) AS acquisitions, count(DISTINCT customer_id) AS customers,
                  sum(acquisition_cost) AS cost
           FROM customer_acquisition GROUP BY campaign_id)
SELECT m.campaign_id, m.channel, m.budget, CAST(coalesce(a.acquisitions, 0) AS BIGINT) AS acquisitions,
       CAST(coalesce(a.customers, 0) AS BIGINT) AS customers,
       CAST(coalesce(a.cost, 0) AS DECIMAL(38,2)) AS total_acquisition_cost,
       CAST((CAST(CASE WHEN CAST((coalesce(a.customers, 0)) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((coalesce(a.cost, 0)) * 100 AS HUGEINT)) * sign(CAST((coalesce(a.customers, 0)) * 100 AS HUGEINT)) * ((2 * abs(CAST((coalesce(a.cost, 0)) * 100 AS HUGEINT)) * 100 + abs(CAST((coalesce(a.customers, 0)) * 100 AS HUGEINT))) // (2 * abs(CAST((coalesce(a.customers, 0)) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS cost_per_customer,
       CAST((CAST(CASE WHEN CAST((m.budget) * 100 AS HUGEINT) = 0 THEN NULL ELSE sign(CAST((coalesce(a.cost, 0)) * 100 AS HUGEINT)) * sign(CAST((m.budget) * 100 AS HUGEINT)) * ((2 * abs(CAST((coalesce(a.cost, 0)) * 100 AS HUGEINT)) * 10000 + abs(CAST((m.budget) * 100 AS HUGEINT))) // (2 * abs(CAST((m.budget) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01) AS DECIMAL(38,2)) AS budget_used_pct
FROM marketing_campaigns m LEFT JOIN a ON m.campaign_id = a.campaign_id
