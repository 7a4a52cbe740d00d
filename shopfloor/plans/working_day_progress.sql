-- working_day_progress: DuckDB statement of what the query returns, over the raw tables.
WITH
cal AS (
    SELECT d::DATE AS date, dayname(d::DATE) AS weekday_name,
           d::DATE IN (SELECT holiday_date FROM holidays) AS is_holiday
    FROM generate_series(DATE '2016-01-01', DATE '2017-12-31', INTERVAL 1 DAY) g(d)),
cal2 AS (SELECT *, isodow(date) < 6 AND NOT is_holiday AS is_working FROM cal),
p AS (SELECT date, is_working::INT AS w, date_trunc('month', date) AS m, year(date) AS y FROM cal2)
SELECT date,
  sum(w) OVER (PARTITION BY m ORDER BY date)::BIGINT AS month_elapsed,
  (sum(w) OVER (PARTITION BY m) - sum(w) OVER (PARTITION BY m ORDER BY date))::BIGINT AS month_remaining,
  sum(w) OVER (PARTITION BY y ORDER BY date)::BIGINT AS year_elapsed,
  (sum(w) OVER (PARTITION BY y) - sum(w) OVER (PARTITION BY y ORDER BY date))::BIGINT AS year_remaining
FROM p
