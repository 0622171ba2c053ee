-- uses: feed_flatten, load_trips, service_calendar
SELECT trip_id, service_date, reason, count(*) AS stop_rows,
       min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM (
    SELECT trip_id, service_date, observed_at,
           CASE WHEN trips.trip_id IS NULL THEN 'unknown_trip'
                WHEN origin IS NULL THEN 'not_running'
                WHEN trips.route_id IS DISTINCT FROM live.route_id THEN 'other_route' END AS reason
    FROM feed_flatten AS live
    LEFT JOIN (FROM load_trips WHERE problem IS NULL) AS trips USING (trip_id)
    LEFT JOIN service_calendar USING (service_id, service_date)
)
WHERE trip_id <> '' AND reason IS NOT NULL
GROUP BY trip_id, service_date, reason
