-- uses: planned_arrivals
SELECT route_id, direction_id, stop_id,
       count(*) FILTER (actual <= 3600) AS headways,
       avg(actual) FILTER (actual <= 3600) AS avg_headway_seconds,
       sum(actual ^ 2) FILTER (actual <= 3600) / nullif(2 * sum(actual) FILTER (actual <= 3600), 0)
           AS actual_wait_seconds,
       sum(plan ^ 2) FILTER (plan <= 3600) / nullif(2 * sum(plan) FILTER (plan <= 3600), 0)
           AS planned_wait_seconds
FROM (
    SELECT *,
           epoch(predicted_arrival - lag(predicted_arrival) OVER (line ORDER BY predicted_arrival))
               AS actual,
           epoch(planned - lag(planned) OVER (line ORDER BY planned)) AS plan
    FROM planned_arrivals
    WINDOW line AS (PARTITION BY service_date, route_id, direction_id, stop_id)
)
GROUP BY route_id, direction_id, stop_id
HAVING headways > 0
