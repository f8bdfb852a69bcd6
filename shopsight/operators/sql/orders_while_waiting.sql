WITH ways AS (
  SELECT order_id, min(CAST(event_time AS DATE)) FILTER (WHERE order_status = 'Shipped') AS shipped,
         min(CAST(event_time AS DATE))
           FILTER (WHERE order_status IN ('Completed', 'Cancelled', 'Returned')) AS ended
  FROM order_status_log GROUP BY order_id
),
on_way AS (
  SELECT h.order_id, h.customer_id, w.shipped, coalesce(w.ended, DATE '9999-12-31') AS ended
  FROM order_headers h JOIN ways w USING (order_id)
)
SELECT o.order_id, o.customer_id, o.order_date, count(*) AS orders_on_way,
       CAST(max(o.order_date - w.shipped) AS INTEGER) AS longest_days
FROM order_headers o
JOIN on_way w ON w.customer_id = o.customer_id AND w.order_id <> o.order_id
             AND w.shipped <= o.order_date AND o.order_date < w.ended
GROUP BY o.order_id, o.customer_id, o.order_date
