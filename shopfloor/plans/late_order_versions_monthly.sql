-- late_order_versions_monthly: DuckDB statement of what the query returns, over the raw tables.
WITH
lines AS (SELECT DISTINCT ON (order_id, item_id) * FROM order_lines),
amt AS (SELECT order_id, round(sum(list_price * quantity * (1 - discount)), 0)::BIGINT AS amount
        FROM lines GROUP BY order_id),
v AS (SELECT DISTINCT order_id, ingested_at, order_date FROM store_orders),
po AS (SELECT order_id, last_day(order_date) AS month, count(*) AS versions,
              count(CASE WHEN ingested_at::DATE - order_date > 30 THEN 1 END) AS late_versions
       FROM v GROUP BY ALL)
SELECT month, sum(versions)::BIGINT AS versions, sum(late_versions)::BIGINT AS late_versions,
       count(CASE WHEN late_versions > 0 THEN 1 END)::BIGINT AS late_orders,
       sum(CASE WHEN late_versions > 0 THEN amount END)::BIGINT AS late_amount
FROM po LEFT JOIN amt USING (order_id) GROUP BY month
