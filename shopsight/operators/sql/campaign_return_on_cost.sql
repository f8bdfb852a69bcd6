-- Completed orders credited to the campaign that last reached the customer, with its cost.
WITH lines AS (SELECT DISTINCT * FROM order_items),
total AS (SELECT order_id, sum(quantity * unit_price - discount_amount) AS revenue FROM lines GROUP BY order_id),
co AS (SELECT * FROM order_headers WHERE order_status = 'Completed'),
acq AS (SELECT a.* FROM customer_acquisition a JOIN marketing_campaigns m ON a.campaign_id = m.campaign_id),
seen AS (SELECT o.order_id, a.campaign_id,
                row_number() OVER (PARTITION BY o.order_id ORDER BY a.acquisition_date DESC, a.acquisition_id DESC) AS rn
         FROM co o JOIN acq a ON o.customer_id = a.customer_id AND a.acquisition_date <= o.order_date),
credited AS (SELECT s.campaign_id, count(*) AS orders, coalesce(sum(t.revenue), 0) AS revenue
             FROM co o LEFT JOIN (SELECT * FROM seen WHERE rn = 1) s ON o.order_id = s.order_id
             LEFT JOIN total t ON o.order_id = t.order_id GROUP BY s.campaign_id),
cost AS (SELECT m.campaign_id, coalesce(sum(a.acquisition_cost), 0) AS cost
         FROM customer_acquisition a LEFT JOIN marketing_campaigns m ON a.campaign_id = m.campaign_id GROUP BY m.campaign_id),
ids AS (SELECT campaign_id FROM marketing_campaigns UNION ALL SELECT NULL),
r AS (SELECT i.campaign_id, coalesce(c.orders, 0) AS orders, coalesce(c.revenue, 0) AS revenue, coalesce(k.cost, 0) AS cost
      FROM ids i LEFT JOIN credited c ON i.campaign_id IS NOT DISTINCT FROM c.campaign_id
      LEFT JOIN cost k ON i.campaign_id IS NOT DISTINCT FROM k.campaign_id)
SELECT campaign_id, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(cost AS DECIMAL(38,2)) AS acquisition_cost,
       CASE WHEN cost <> 0 THEN CAST(sign(revenue) * ((2 * CAST(abs(revenue) * 100 AS HUGEINT) * 100 + CAST(cost * 100 AS HUGEINT))
            // (2 * CAST(cost * 100 AS HUGEINT))) * 0.01 AS DECIMAL(38,2)) END AS return_on_cost
FROM r
