-- Accounts sharing an email once case and surrounding white space are ignored.
WITH n AS (SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_normalized
           FROM customers WHERE email IS NOT NULL)
SELECT email_normalized, CAST(count(*) AS BIGINT) AS accounts, list_sort(list(customer_id)) AS customer_ids,
       min(customer_id) AS keep_customer_id
FROM n GROUP BY email_normalized HAVING count(*) >= 2
