-- Row count of each shop table as stored.
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS record_count FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'order_headers', count(*) FROM order_headers
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'order_status_log', count(*) FROM order_status_log
UNION ALL SELECT 'marketing_campaigns', count(*) FROM marketing_campaigns
UNION ALL SELECT 'customer_acquisition', count(*) FROM customer_acquisition
