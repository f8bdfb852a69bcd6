-- Surviving customer accounts after merging those that share an email.
WITH c AS (SELECT * REPLACE (nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email) FROM customers),
g AS (SELECT *, CASE WHEN email IS NULL THEN customer_id ELSE min(customer_id) OVER (PARTITION BY email) END AS survivor FROM c),
o AS (SELECT g.survivor, count(*) AS n FROM order_headers h JOIN g ON h.customer_id = g.customer_id GROUP BY 1),
a AS (SELECT g.survivor, count(*) AS n FROM customer_acquisition q JOIN g ON q.customer_id = g.customer_id GROUP BY 1),
r AS (SELECT survivor AS customer_id, any_value(email) AS email,
             arg_min(first_name, customer_id) AS first_name, arg_min(last_name, customer_id) AS last_name,
             arg_min(registration_date, customer_id) AS registration_date, arg_min(birth_date, customer_id) AS birth_date,
             arg_min(gender, customer_id) AS gender, arg_min(city, customer_id) AS city, arg_min(state, customer_id) AS state,
             arg_min(country, customer_id) AS country, arg_min(customer_lifetime_value, customer_id) AS customer_lifetime_value,
             arg_min(created_at, customer_id) AS created_at, count(*) AS merged_accounts
      FROM g GROUP BY survivor)
SELECT r.*, coalesce(o.n, 0) AS orders, coalesce(a.n, 0) AS acquisitions
FROM r LEFT JOIN o ON r.customer_id = o.survivor LEFT JOIN a ON r.customer_id = a.survivor
