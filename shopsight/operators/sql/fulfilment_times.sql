-- Per order month: orders shipped and completed, mean hours to ship and to complete.
WITH f AS (SELECT order_id, min(event_time) FILTER (WHERE order_status = 'Shipped') AS shipped_at,
                  min(event_time) FILTER (WHERE order_status = 'Completed') AS completed_at
           FROM order_status_log GROUP BY order_id),
x AS (SELECT h.order_date, f.shipped_at, f.completed_at,
             epoch_us(CAST(h.order_date AS TIMESTAMP) AT TIME ZONE 'UTC') AS start_us
      FROM order_headers h JOIN f ON h.order_id = f.order_id WHERE f.shipped_at IS NOT NULL)
SELECT strftime(order_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS shipped_orders,
       CAST(count(completed_at) AS BIGINT) AS completed_orders,
       avg((epoch_us(shipped_at) - start_us) / 3600000000.0) AS avg_hours_to_ship,
       avg((epoch_us(completed_at) - start_us) / 3600000000.0) AS avg_hours_to_complete
FROM x GROUP BY 1
