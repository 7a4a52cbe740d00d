-- customer_cohort_retention: DuckDB statement of what the query returns, over the raw tables.
WITH
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
        FROM store_orders) WHERE rn = 1),
active AS (SELECT DISTINCT customer_id, last_day(order_date) AS month FROM cur),
cohorts AS (
    SELECT customer_id, min(last_day(order_date)) AS cohort
    FROM cur WHERE order_status = 4 AND customer_id IS NOT NULL GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS customers FROM cohorts GROUP BY cohort),
months AS (SELECT DISTINCT month FROM active),
back AS (
    SELECT cohort, month, count(*) AS returned
    FROM cohorts JOIN active USING (customer_id) WHERE month > cohort GROUP BY ALL)
SELECT cohort, month, customers, coalesce(returned, 0) AS returned, coalesce(returned, 0) / customers AS return_rate
FROM sizes JOIN months ON month > cohort LEFT JOIN back USING (cohort, month)
