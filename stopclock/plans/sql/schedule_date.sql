SELECT table_name, column_name, text,
       CASE WHEN regexp_full_match(text, '[0-9]{8}') AND text >= '0001'
            THEN try_strptime(text, '%Y%m%d')::DATE END AS value,
       count(*) AS row_count
FROM (
    SELECT 'calendar', 'start_date', start_date FROM calendar_txt
    UNION ALL SELECT 'calendar', 'end_date', end_date FROM calendar_txt
    UNION ALL SELECT 'calendar_dates', 'date', date FROM calendar_dates_txt
) AS texts(table_name, column_name, text)
WHERE text <> ''
GROUP BY table_name, column_name, text
