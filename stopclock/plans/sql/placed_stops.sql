-- The stops without a problem whose coordinates can be put on a map.
-- uses: load_stops
SELECT stop_id, stop_lat AS lat, stop_lon AS lon
FROM load_stops
WHERE problem IS NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
