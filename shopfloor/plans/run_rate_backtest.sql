-- run_rate_backtest: DuckDB statement of what the query returns, over the raw tables.
WITH
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
        FROM store_orders) WHERE rn = 1),
lines AS (
    SELECT order_id, item_id, any_value(product_id) AS product_id, any_value(quantity) AS quantity,
           any_value(list_price) AS list_price, any_value(discount) AS discount
    FROM order_lines GROUP BY order_id, item_id),
ls AS (SELECT order_id, sum(list_price * quantity * (1 - discount)) AS s FROM lines GROUP BY order_id),
daily AS (
  SELECT c.order_date AS date, st.store_name AS store,
         round(sum(ls.s), 0)::BIGINT AS amount,
         round(sum(CASE WHEN c.order_status = 4 THEN ls.s END), 0)::BIGINT AS completed_amount
  FROM cur c LEFT JOIN ls USING (order_id) LEFT JOIN stores st ON st.store_id = c.store_id
  GROUP BY c.order_date, st.store_name),cal AS (
    SELECT d::DATE AS date, dayname(d::DATE) AS weekday_name,
           d::DATE IN (SELECT holiday_date FROM holidays) AS is_holiday
    FROM generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY) g(d)),
cal2 AS (SELECT *, isodow(date) < 6 AND NOT is_holiday AS is_working FROM cal),
p AS (SELECT date, is_working::INT AS w, date_trunc('month', date) AS m, year(date) AS y FROM cal2),
prog AS (SELECT date,
  sum(w) OVER (PARTITION BY m ORDER BY date) AS me,
  sum(w) OVER (PARTITION BY m) - sum(w) OVER (PARTITION BY m ORDER BY date) AS mr,
  sum(w) OVER (PARTITION BY y ORDER BY date) AS ye,
  sum(w) OVER (PARTITION BY y) - sum(w) OVER (PARTITION BY y ORDER BY date) AS yr FROM p),
bt AS (SELECT store, date,
  sum(completed_amount) OVER (PARTITION BY store, date_trunc('month', date) ORDER BY date) AS mtd,
  sum(completed_amount) OVER (PARTITION BY store, date_trunc('month', date)) AS month_total FROM daily)
SELECT store, bt.date, (mtd + CASE WHEN mtd IS NOT NULL AND me > 0 THEN sign(mtd) * ((2 * abs(mtd) * mr + me) // (2 * me)) END)::BIGINT AS month_forecast, month_total::BIGINT AS month_total,
  (mtd + CASE WHEN mtd IS NOT NULL AND me > 0 THEN sign(mtd) * ((2 * abs(mtd) * mr + me) // (2 * me)) END - month_total)::BIGINT AS error
FROM bt LEFT JOIN prog ON prog.date = bt.date
