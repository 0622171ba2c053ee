-- uses: daily_route_summary
SELECT *,
       median(abs(day_median - route_median)) OVER (PARTITION BY route_id) AS route_deviation,
       abs(day_median - route_median) > 4 * route_deviation AS is_anomaly
FROM (
    SELECT route_id, service_date, median_delay_seconds AS day_median,
           median(median_delay_seconds) OVER (PARTITION BY route_id) AS route_median
    FROM daily_route_summary
    QUALIFY count(*) OVER (PARTITION BY route_id) >= 7
)
