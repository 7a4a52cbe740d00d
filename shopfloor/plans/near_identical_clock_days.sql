-- near_identical_clock_days: DuckDB statement of what the query returns, over the raw tables.
WITH RECURSIVE
e AS (
    SELECT entry_date AS date, person_id, split_part(entry_time, ':', 1)::INT * 60 + split_part(entry_time, ':', 2)::INT AS minute_of_day
    FROM clock_entries
    WHERE entry_date IS NOT NULL AND person_id IS NOT NULL
      AND regexp_full_match(entry_time, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')),
days AS (SELECT person_id, date, list(minute_of_day ORDER BY minute_of_day) AS times FROM e GROUP BY person_id, date),
pairs AS (
    SELECT a.person_id, a.date, b.date AS other,
           list_max(list_transform(list_zip(a.times, b.times), lambda t: abs(t[1] - t[2]))) AS apart
    FROM days a JOIN days b ON a.person_id = b.person_id AND last_day(a.date) = last_day(b.date)
                           AND len(a.times) = len(b.times)),
reach AS (
    SELECT person_id, date, other FROM pairs WHERE apart <= 2
    UNION
    SELECT r.person_id, r.date, p.other FROM reach r
    JOIN pairs p ON p.person_id = r.person_id AND p.date = r.other AND p.apart <= 2),
grouped AS (SELECT person_id, date, min(other) AS first_date, count(*) AS group_size FROM reach GROUP BY ALL),
spreads AS (
    SELECT g.person_id, g.first_date, max(apart) AS spread
    FROM grouped g JOIN reach r USING (person_id, date) JOIN pairs p USING (person_id, date, other) GROUP BY ALL)
SELECT person_id, date, len(times)::BIGINT AS entries, first_date, group_size, spread::BIGINT AS spread
FROM grouped JOIN days USING (person_id, date) JOIN spreads USING (person_id, first_date)
WHERE group_size >= 3
