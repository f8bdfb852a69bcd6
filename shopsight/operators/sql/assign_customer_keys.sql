-- Dense surrogate keys for distinct emails, numbered by the smallest customer id holding each.
WITH e AS (SELECT email, min(customer_id) AS source_customer_id FROM customers
           WHERE email IS NOT NULL GROUP BY email)
SELECT email, CAST(row_number() OVER (ORDER BY source_customer_id, email) AS BIGINT) AS customer_key,
       source_customer_id
FROM e
