-- uses: daily_route_summary
SELECT route_id, service_date,
       100 * sum(on_time) FILTER (age = 0) / sum(visits) FILTER (age = 0) AS day_percentage,
       (sum(visits) FILTER (age < 7))::BIGINT AS week_observations,
       100 * sum(on_time) FILTER (age < 7) / week_observations AS week_percentage,
       100 * sum(on_time) FILTER (age >= 7) / sum(visits) FILTER (age >= 7)
           AS previous_week_percentage
FROM (
    SELECT route_id, day.service_date, day.service_date - other.service_date AS age,
           other.total_observations AS visits, other.on_time_count AS on_time
    FROM daily_route_summary AS day JOIN daily_route_summary AS other USING (route_id)
)
WHERE age BETWEEN 0 AND 13
GROUP BY route_id, service_date
