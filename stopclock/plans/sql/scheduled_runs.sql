-- Each trip that names a route, on each date on which it runs.
-- uses: load_trips, service_calendar
SELECT trip_id, route_id, service_date
FROM load_trips JOIN service_calendar USING (service_id)
WHERE problem IS NULL AND route_id IS NOT NULL
