-- uses: scheduled_runs, trip_run_summary
SELECT service_date, coalesce(planned.route_id, seen.route_id) AS route_id,
       count(planned.trip_id) AS scheduled_trips,
       count(planned.trip_id) FILTER (seen.trip_id IS NOT NULL) AS observed_trips,
       count(*) FILTER (seen.trip_id IS NULL) AS missed_trips,
       count(*) FILTER (planned.trip_id IS NULL) AS unscheduled_trips,
       100 * observed_trips / nullif(scheduled_trips, 0) AS coverage_percentage
FROM (
    SELECT * FROM scheduled_runs
    WHERE service_date BETWEEN (SELECT min(service_date) FROM stop_delay_events)
                           AND (SELECT max(service_date) FROM stop_delay_events)
) AS planned
FULL JOIN trip_run_summary AS seen USING (trip_id, service_date)
GROUP BY 1, 2
