-- Every distinct raw order line with its first failing rule, or accepted.
WITH lines AS (SELECT DISTINCT * FROM order_items),
r AS (
  SELECT l.order_item_id,
         CASE WHEN l.order_id IS NULL OR l.order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
                THEN 'unknown_order'
              WHEN l.product_id IS NULL OR l.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
                THEN 'unknown_product'
              WHEN l.quantity IS NULL OR l.quantity < 1 THEN 'bad_quantity'
              WHEN l.unit_price IS NULL THEN 'missing_price' END AS reason
  FROM lines l)
SELECT order_item_id, reason IS NULL AS accepted, reason FROM r
