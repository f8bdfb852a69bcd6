-- Orders awaiting shipment and in transit at the end of every day up to 2025-09-30.
WITH o AS (SELECT order_id, order_date FROM order_headers WHERE order_date IS NOT NULL),
e AS (SELECT DISTINCT event_id, order_id, order_status, event_time FROM order_status_log WHERE event_time IS NOT NULL),
seq AS (SELECT order_id, order_status, CAST(event_time AS DATE) AS since,
               lead(CAST(event_time AS DATE)) OVER (PARTITION BY order_id ORDER BY event_time,
                 CASE order_status WHEN 'Shipped' THEN 1 WHEN 'Completed' THEN 2 WHEN 'Cancelled' THEN 2
                                   WHEN 'Returned' THEN 3 ELSE 0 END, event_id) AS until
        FROM e),
f AS (SELECT order_id, min(since) AS first_event FROM seq GROUP BY order_id),
days AS (SELECT CAST(unnest(generate_series((SELECT min(order_date) FROM o), DATE '2025-09-30', INTERVAL 1 DAY)) AS DATE) AS day),
w AS (SELECT day, count(*) AS n FROM days JOIN o ON order_date <= day LEFT JOIN f ON o.order_id = f.order_id
      WHERE first_event IS NULL OR first_event > day GROUP BY day),
m AS (SELECT day, count(*) AS n FROM seq JOIN o ON seq.order_id = o.order_id
      JOIN days ON day >= since AND day >= order_date AND (until IS NULL OR day < until)
      WHERE order_status = 'Shipped' GROUP BY day)
SELECT days.day, coalesce(w.n, 0) AS awaiting_shipment, coalesce(m.n, 0) AS in_transit
FROM days LEFT JOIN w ON days.day = w.day LEFT JOIN m ON days.day = m.day
