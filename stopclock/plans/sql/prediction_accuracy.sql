-- uses: poll_predictions, stream_latest_state
SELECT route_id,
       CASE WHEN lead >= 1800 THEN 30 WHEN lead >= 900 THEN 15 WHEN lead >= 600 THEN 10
            WHEN lead >= 360 THEN 6 WHEN lead >= 180 THEN 3 ELSE 0 END AS horizon_minutes,
       count(*) AS predictions,
       count(*) FILTER (abs(miss) <= 60) AS within_minute,
       avg(miss) AS mean_error,
       avg(abs(miss)) AS mean_abs_error,
       quantile_cont(abs(miss), 0.95) AS p95_abs_error
FROM (
    SELECT final.route_id,
           epoch(earlier.predicted_arrival - earlier.observed_at) AS lead,
           epoch(final.predicted_arrival - earlier.predicted_arrival) AS miss
    FROM poll_predictions AS earlier
    JOIN stream_latest_state AS final USING (trip_id, stop_id, stop_sequence, service_date)
    WHERE trip_id <> '' AND earlier.snapshot_id <> final.snapshot_id
)
WHERE lead >= 0 AND miss IS NOT NULL
GROUP BY ALL
