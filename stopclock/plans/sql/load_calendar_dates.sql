-- uses: schedule_date
SELECT nullif(service_id, '') AS service_id, value AS date, number AS exception_type,
       CASE WHEN coalesce(service_id, '') = '' OR text IS NULL THEN 'missing_value'
            WHEN value IS NULL OR (exception_type <> '' AND number IS NULL) THEN 'bad_value'
            WHEN count(*) OVER (PARTITION BY service_id, value) > 1 THEN 'repeated_key'
       END AS problem
FROM (
    SELECT *, try_cast(regexp_extract(exception_type, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS number
    FROM calendar_dates_txt
)
LEFT JOIN (SELECT DISTINCT text, value FROM schedule_date) ON text = date
