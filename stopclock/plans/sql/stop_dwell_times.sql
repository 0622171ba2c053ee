SELECT stop_id, hour_of_day,
       count(*) FILTER (is_plausible) AS dwells,
       count(*) FILTER (NOT is_plausible) AS implausible_dwells,
       quantile_cont(dwell, 0.5) FILTER (is_plausible) AS median_dwell_seconds,
       quantile_cont(dwell, 0.95) FILTER (is_plausible) AS p95_dwell_seconds,
       avg(departure_delay::BIGINT - arrival_delay) FILTER (is_plausible) AS avg_excess_seconds
FROM (
    SELECT *, date_diff('second', predicted_arrival, predicted_departure) AS dwell,
           dwell BETWEEN 0 AND 1800 AS is_plausible
    FROM stop_delay_events
)
WHERE dwell IS NOT NULL
GROUP BY stop_id, hour_of_day
