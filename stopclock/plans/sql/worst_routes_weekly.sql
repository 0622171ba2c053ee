-- uses: load_routes
WITH weeks AS (
    SELECT date_trunc('week', service_date)::DATE AS week_start, route_id,
           count(*) AS total_observations,
           count(*) FILTER (is_on_time) AS on_time_count,
           avg(arrival_delay) AS avg_delay_seconds,
           100 * on_time_count / total_observations AS on_time_percentage
    FROM stop_delay_events
    WHERE arrival_delay IS NOT NULL
    GROUP BY week_start, route_id
    HAVING count(*) >= 50
)
SELECT week_start,
       row_number() OVER (
           PARTITION BY week_start ORDER BY on_time_percentage, total_observations DESC, route_id
       )::INTEGER AS week_rank,
       route_id, route_short_name, route_long_name,
       total_observations, on_time_count, avg_delay_seconds, on_time_percentage
FROM weeks LEFT JOIN (FROM load_routes WHERE problem IS NULL) USING (route_id)
QUALIFY week_rank <= 10
