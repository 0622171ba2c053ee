-- uses: placed_stops
WITH RECURSIVE links AS (
    SELECT a.stop_id AS source, b.stop_id AS target
    FROM placed_stops AS a
    JOIN placed_stops AS b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
    WHERE 2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) <= 150
), reach AS (
    SELECT stop_id, stop_id AS reached FROM placed_stops
    UNION
    SELECT stop_id, target FROM reach JOIN links ON source = reached
), members AS (
    SELECT stop_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY stop_id
)
SELECT members.*, coalesce(visits, 0) AS cluster_observations,
       100 * on_time / visits AS cluster_on_time_percentage
FROM members
LEFT JOIN (
    SELECT cluster_id, count(*) AS visits, count(*) FILTER (is_on_time) AS on_time
    FROM stop_delay_events JOIN members USING (stop_id)
    WHERE arrival_delay IS NOT NULL
    GROUP BY cluster_id
) USING (cluster_id)
