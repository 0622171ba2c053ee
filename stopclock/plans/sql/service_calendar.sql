-- uses: load_calendar, load_calendar_dates
WITH weekly AS (
    SELECT service_id, day::DATE AS service_date
    FROM (
        SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day
        FROM load_calendar WHERE problem IS NULL
    )
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(day)]
), exceptions AS (
    SELECT * FROM load_calendar_dates WHERE problem IS NULL
)
SELECT *, 'calendar' AS origin
FROM (FROM weekly EXCEPT SELECT service_id, date FROM exceptions WHERE exception_type = 2)
UNION ALL
SELECT *, 'added'
FROM (SELECT service_id, date FROM exceptions WHERE exception_type = 1 EXCEPT FROM weekly)
