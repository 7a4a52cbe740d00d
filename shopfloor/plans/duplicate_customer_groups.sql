-- duplicate_customer_groups: DuckDB statement of what the query returns, over the raw tables.
WITH
k AS (SELECT DISTINCT customer_id, lower(trim(email)) AS email_key FROM customers
      WHERE email IS NOT NULL AND trim(email) <> ''),
s AS (SELECT email_key, count(*) AS group_size FROM k GROUP BY email_key HAVING count(*) > 1)
SELECT k.email_key, k.customer_id, s.group_size::BIGINT AS group_size FROM k JOIN s USING (email_key)
