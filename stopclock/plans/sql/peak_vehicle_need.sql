-- uses: scheduled_runs, timed_stops, trip_run_summary
WITH periods AS (
    SELECT service_date, route_id, 'observed' AS basis,
           date_trunc('second', start_time) AS starts, date_trunc('second', end_time) AS ends
    FROM trip_run_summary
    UNION ALL
    SELECT service_date, route_id, 'scheduled',
           service_date + to_seconds(least(min(arrives), min(leaves))),
           service_date + to_seconds(greatest(max(arrives), max(leaves)))
    FROM scheduled_runs JOIN timed_stops USING (trip_id)
    WHERE service_date BETWEEN (SELECT min(service_date) FROM stop_delay_events)
                           AND (SELECT max(service_date) FROM stop_delay_events)
    GROUP BY service_date, route_id, trip_id
), peaks AS (
    SELECT service_date, route_id, basis, moment, count(*) AS peak
    FROM (SELECT DISTINCT service_date, route_id, basis, starts AS moment FROM periods)
    JOIN periods USING (service_date, route_id, basis)
    WHERE starts <= moment AND moment < ends
    GROUP BY service_date, route_id, basis, moment
    QUALIFY row_number() OVER (
        PARTITION BY service_date, route_id, basis ORDER BY count(*) DESC, moment) = 1
)
SELECT service_date, route_id,
       coalesce(max(peak) FILTER (basis = 'scheduled'), 0) AS scheduled_peak,
       max(moment) FILTER (basis = 'scheduled') AS scheduled_peak_at,
       coalesce(max(peak) FILTER (basis = 'observed'), 0) AS observed_peak,
       max(moment) FILTER (basis = 'observed') AS observed_peak_at
FROM peaks
GROUP BY service_date, route_id
