-- uses: neighbouring_visits, placed_stops
SELECT segments.*,
       2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2)))
           AS distance_m,
       3.6 * distance_m / median_seconds AS speed_kmh
FROM (
    SELECT from_stop_id, stop_id AS to_stop_id, hour_of_day, count(*) AS passes,
           quantile_cont(epoch(predicted_arrival - from_departure), 0.5) AS median_seconds
    FROM neighbouring_visits
    WHERE epoch(predicted_arrival - from_departure) BETWEEN 1 AND 7200
    GROUP BY ALL
) AS segments
JOIN placed_stops AS a ON a.stop_id = from_stop_id
JOIN placed_stops AS b ON b.stop_id = to_stop_id
