-- uses: trip_run_summary
SELECT trip_id, min(service_date) AS first_date, max(service_date) AS last_date,
       count(*) AS runs, avg(end_delay) AS avg_end_delay
FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY service_date)
              - row_number() OVER (PARTITION BY trip_id, end_delay > 300 ORDER BY service_date)
              AS island
    FROM trip_run_summary WHERE end_delay IS NOT NULL
)
WHERE end_delay > 300
GROUP BY trip_id, island
HAVING count(*) >= 3
