-- uses: feed_flatten
WITH readings AS (
    SELECT trip_id, service_date, observed_at, snapshot_id,
           max(coalesce(arrival_delay, departure_delay)) AS delay
    FROM feed_flatten WHERE trip_id <> ''
    GROUP BY trip_id, service_date, observed_at, snapshot_id
    HAVING delay IS NOT NULL
), islands AS (
    SELECT *, lead(observed_at) OVER run AS next_at,
           row_number() OVER run - row_number() OVER (
               PARTITION BY trip_id, service_date, delay > 300
               ORDER BY observed_at, snapshot_id) AS island
    FROM readings
    WINDOW run AS (PARTITION BY trip_id, service_date ORDER BY observed_at, snapshot_id)
)
SELECT trip_id, service_date,
       first(snapshot_id ORDER BY observed_at, snapshot_id) AS raised_snapshot_id,
       min(observed_at) AS raised_at,
       last(next_at ORDER BY observed_at, snapshot_id) AS cleared_at,
       count(*) AS readings,
       max(delay) AS peak_delay
FROM islands
WHERE delay > 300
GROUP BY trip_id, service_date, island
