SELECT *, 100 * sum(observations) OVER (PARTITION BY route_id ORDER BY delay_minute)
          / sum(observations) OVER (PARTITION BY route_id) AS cumulative_percentage
FROM (
    SELECT route_id, least(30, greatest(-10, floor(arrival_delay / 60)))::INTEGER AS delay_minute,
           count(*) AS observations
    FROM stop_delay_events
    WHERE arrival_delay IS NOT NULL
    GROUP BY ALL
)
