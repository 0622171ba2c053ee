-- uses: schedule_date
WITH dates AS (SELECT DISTINCT text, value FROM schedule_date)
SELECT nullif(service_id, '') AS service_id,
       nullif(monday, '') = '1' AS monday,
       nullif(tuesday, '') = '1' AS tuesday,
       nullif(wednesday, '') = '1' AS wednesday,
       nullif(thursday, '') = '1' AS thursday,
       nullif(friday, '') = '1' AS friday,
       nullif(saturday, '') = '1' AS saturday,
       nullif(sunday, '') = '1' AS sunday,
       starts.value AS start_date,
       ends.value AS end_date,
       CASE WHEN coalesce(service_id, '') = '' THEN 'missing_value'
            WHEN (starts.text IS NOT NULL AND starts.value IS NULL)
                 OR (ends.text IS NOT NULL AND ends.value IS NULL) THEN 'bad_value'
            WHEN count(*) OVER (PARTITION BY service_id) > 1 THEN 'repeated_key' END AS problem
FROM calendar_txt
LEFT JOIN dates AS starts ON starts.text = start_date
LEFT JOIN dates AS ends ON ends.text = end_date
