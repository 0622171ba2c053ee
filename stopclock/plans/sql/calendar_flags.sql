-- uses: load_calendar
SELECT * EXCLUDE (start_date, end_date, problem) FROM load_calendar
