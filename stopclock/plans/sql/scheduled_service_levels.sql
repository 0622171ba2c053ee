-- uses: scheduled_runs, timed_stops
SELECT route_id, service_date,
       count(*) AS scheduled_trips,
       coalesce(sum(visits), 0)::BIGINT AS scheduled_visits,
       coalesce(sum(ends - starts), 0)::BIGINT AS service_seconds,
       min(starts) AS first_seconds,
       max(ends) AS last_seconds
FROM scheduled_runs
LEFT JOIN (
    SELECT trip_id, count(*) AS visits,
           least(min(arrives), min(leaves)) AS starts, greatest(max(arrives), max(leaves)) AS ends
    FROM timed_stops GROUP BY trip_id
) USING (trip_id)
GROUP BY route_id, service_date
