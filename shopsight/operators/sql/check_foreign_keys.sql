-- Orphan references of the five foreign keys (NULL keys pass; lines count once per id).
WITH lines AS (SELECT DISTINCT order_item_id, order_id, product_id FROM order_items)
SELECT 'order_headers.customer_id' AS relation, CAST(count(*) AS BIGINT) AS orphans FROM order_headers o
  WHERE o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_items.order_id', count(*) FROM lines l
  WHERE l.order_id IS NOT NULL AND l.order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_items.product_id', count(*) FROM lines l
  WHERE l.product_id IS NOT NULL AND l.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'customer_acquisition.customer_id', count(*) FROM customer_acquisition a
  WHERE a.customer_id IS NOT NULL AND a.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'customer_acquisition.campaign_id', count(*) FROM customer_acquisition a
  WHERE a.campaign_id IS NOT NULL AND a.campaign_id NOT IN (SELECT campaign_id FROM marketing_campaigns WHERE campaign_id IS NOT NULL)
