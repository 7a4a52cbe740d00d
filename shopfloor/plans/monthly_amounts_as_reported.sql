-- monthly_amounts_as_reported: DuckDB statement of what the query returns, over the raw tables.
WITH
lines AS (SELECT DISTINCT ON (order_id, item_id) * FROM order_lines),
amt AS (
    SELECT order_id, round(sum(list_price * quantity * (1 - discount)), 0)::BIGINT AS amount
    FROM lines GROUP BY order_id),
ends AS (
    SELECT last_day(d::DATE) AS as_of
    FROM generate_series((SELECT date_trunc('month', least(min(order_date), min(ingested_at)::DATE)) FROM store_orders),
                         (SELECT max(ingested_at) FROM store_orders), INTERVAL 1 MONTH) g(d)),
known AS (
    SELECT as_of, order_id, arg_max_null(order_status, ingested_at) AS order_status, max_by(order_date, ingested_at) AS order_date
    FROM store_orders JOIN ends ON ingested_at < as_of + INTERVAL 1 DAY
    GROUP BY as_of, order_id)
SELECT last_day(order_date) AS month, as_of,
       sum(CASE WHEN order_status = 4 THEN amount END)::BIGINT AS completed_amount,
       sum(CASE WHEN order_status IN (1, 2) THEN amount END)::BIGINT AS pending_amount,
       sum(CASE WHEN order_status = 3 THEN amount END)::BIGINT AS lost_amount
FROM known LEFT JOIN amt USING (order_id)
WHERE last_day(order_date) <= as_of
GROUP BY ALL
