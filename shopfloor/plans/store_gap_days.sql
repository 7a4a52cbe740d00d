-- store_gap_days: DuckDB statement of what the query returns, over the raw tables.
WITH
spans AS (SELECT store_id, min(order_date) AS lo, max(order_date) AS hi FROM store_orders GROUP BY store_id),
days AS (SELECT store_id, d::DATE AS date FROM spans, generate_series(lo, hi, INTERVAL 1 DAY) g(d))
SELECT store_id, date FROM days
WHERE isodow(date) < 6 AND date NOT IN (SELECT holiday_date FROM holidays)
  AND NOT EXISTS (SELECT 1 FROM store_orders s WHERE s.store_id = days.store_id AND s.order_date = days.date)
