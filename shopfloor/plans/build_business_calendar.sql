-- build_business_calendar: DuckDB statement of what the query returns, over the raw tables.
WITH
cal AS (
    SELECT d::DATE AS date, dayname(d::DATE) AS weekday_name,
           d::DATE IN (SELECT holiday_date FROM holidays) AS is_holiday
    FROM generate_series(DATE '2016-01-01', DATE '2017-12-31', INTERVAL 1 DAY) g(d)),
cal2 AS (SELECT *, isodow(date) < 6 AND NOT is_holiday AS is_working FROM cal)
SELECT date, weekday_name, is_holiday, is_working FROM cal2
