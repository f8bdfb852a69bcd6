-- Raw order lines with re-delivered copies removed.
SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price, discount_amount,
       CAST(created_at AS TIMESTAMPTZ) AS created_at
FROM order_items
