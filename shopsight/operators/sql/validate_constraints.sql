-- Violations of key, uniqueness, not-null and length rules per table and check.
SELECT 'customers' AS table_name, 'customer_id:duplicate' AS check_name, CAST(count(customer_id) - count(DISTINCT customer_id) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'email:duplicate' AS check_name, CAST(count(email) - count(DISTINCT email) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers', 'customer_id:null', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'email:null', CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'email:too_long', CAST(count(*) FILTER (WHERE length(email) > 255) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'first_name:too_long', CAST(count(*) FILTER (WHERE length(first_name) > 100) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'last_name:too_long', CAST(count(*) FILTER (WHERE length(last_name) > 100) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'gender:too_long', CAST(count(*) FILTER (WHERE length(gender) > 10) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'city:too_long', CAST(count(*) FILTER (WHERE length(city) > 100) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'state:too_long', CAST(count(*) FILTER (WHERE length(state) > 50) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'country:too_long', CAST(count(*) FILTER (WHERE length(country) > 50) AS BIGINT) FROM customers
UNION ALL
SELECT 'products' AS table_name, 'product_id:duplicate' AS check_name, CAST(count(product_id) - count(DISTINCT product_id) AS BIGINT) AS violations FROM products
UNION ALL
SELECT 'products', 'product_id:null', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM products
UNION ALL
SELECT 'products', 'product_name:null', CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) FROM products
UNION ALL
SELECT 'products', 'product_name:too_long', CAST(count(*) FILTER (WHERE length(product_name) > 255) AS BIGINT) FROM products
UNION ALL
SELECT 'products', 'category:too_long', CAST(count(*) FILTER (WHERE length(category) > 100) AS BIGINT) FROM products
UNION ALL
SELECT 'products', 'subcategory:too_long', CAST(count(*) FILTER (WHERE length(subcategory) > 100) AS BIGINT) FROM products
UNION ALL
SELECT 'products', 'brand:too_long', CAST(count(*) FILTER (WHERE length(brand) > 100) AS BIGINT) FROM products
UNION ALL
SELECT 'order_headers' AS table_name, 'order_id:duplicate' AS check_name, CAST(count(order_id) - count(DISTINCT order_id) AS BIGINT) AS violations FROM order_headers
UNION ALL
SELECT 'order_headers', 'order_id:null', CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) FROM order_headers
UNION ALL
SELECT 'order_headers', 'order_status:too_long', CAST(count(*) FILTER (WHERE length(order_status) > 50) AS BIGINT) FROM order_headers
UNION ALL
SELECT 'order_headers', 'payment_method:too_long', CAST(count(*) FILTER (WHERE length(payment_method) > 50) AS BIGINT) FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id:duplicate' AS check_name, CAST(count(order_item_id) - count(DISTINCT order_item_id) AS BIGINT) AS violations FROM order_items
UNION ALL
SELECT 'order_items', 'order_item_id:null', CAST(count(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) FROM order_items
UNION ALL
SELECT 'marketing_campaigns' AS table_name, 'campaign_id:duplicate' AS check_name, CAST(count(campaign_id) - count(DISTINCT campaign_id) AS BIGINT) AS violations FROM marketing_campaigns
UNION ALL
SELECT 'marketing_campaigns', 'campaign_id:null', CAST(count(*) FILTER (WHERE campaign_id IS NULL) AS BIGINT) FROM marketing_campaigns
UNION ALL
SELECT 'marketing_campaigns', 'campaign_name:too_long', CAST(count(*) FILTER (WHERE length(campaign_name) > 255) AS BIGINT) FROM marketing_campaigns
UNION ALL
SELECT 'marketing_campaigns', 'channel:too_long', CAST(count(*) FILTER (WHERE length(channel) > 100) AS BIGINT) FROM marketing_campaigns
UNION ALL
SELECT 'customer_acquisition' AS table_name, 'acquisition_id:duplicate' AS check_name, CAST(count(acquisition_id) - count(DISTINCT acquisition_id) AS BIGINT) AS violations FROM customer_acquisition
UNION ALL
SELECT 'customer_acquisition', 'acquisition_id:null', CAST(count(*) FILTER (WHERE acquisition_id IS NULL) AS BIGINT) FROM customer_acquisition
