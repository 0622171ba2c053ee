-- uses: timed_stops
WITH judged AS (
    SELECT trip_id, stop_sequence, stop_id,
           (arrival_time IS NOT NULL AND arrives IS NULL)
               OR (departure_time IS NOT NULL AND leaves IS NULL) AS bad_clock,
           leaves < arrives AS leaves_before_arrival,
           coalesce(arrives, leaves) < lag(coalesce(leaves, arrives) IGNORE NULLS) OVER trip
               AS runs_backwards,
           coalesce(arrives, leaves) IS NULL
               AND (lag(stop_id) OVER trip IS NULL OR lead(stop_id) OVER trip IS NULL)
               AS untimed_end
    FROM timed_stops
    WINDOW trip AS (PARTITION BY trip_id ORDER BY stop_sequence)
)
SELECT trip_id, stop_sequence, fault, stop_id
FROM judged
UNPIVOT (applies FOR fault IN (bad_clock, leaves_before_arrival, runs_backwards, untimed_end))
WHERE applies
