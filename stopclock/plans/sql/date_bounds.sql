SELECT service_date, service_date + 1 AS nightly_run_date,
       min(observed_at)::DATE AS first_written_date,
       max(observed_at)::DATE AS last_written_date,
       count(*) FILTER (observed_at >= service_date + 2) AS visits_written_later
FROM stop_delay_events
GROUP BY service_date
