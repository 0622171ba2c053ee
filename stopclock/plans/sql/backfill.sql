-- uses: hourly_route_summary
SELECT day::DATE AS date,
       count(DISTINCT route_id) AS daily_route_summaries,
       count(route_id) AS hourly_route_summaries
FROM generate_series(DATE '2024-09-24', DATE '2024-10-27', INTERVAL 1 DAY) AS days(day)
LEFT JOIN hourly_route_summary ON service_date = day
GROUP BY day
