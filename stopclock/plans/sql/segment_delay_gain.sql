-- uses: neighbouring_visits
SELECT route_id, from_stop_id, stop_id AS to_stop_id,
       count(*) AS passes,
       sum(gain)::BIGINT AS total_gain_seconds,
       avg(gain) AS avg_gain_seconds,
       quantile_cont(gain, 0.5) AS median_gain_seconds,
       rank() OVER (PARTITION BY route_id ORDER BY sum(gain) DESC)::INTEGER AS route_rank
FROM (
    SELECT *, coalesce(arrival_delay, departure_delay)::BIGINT - from_delay AS gain
    FROM neighbouring_visits
)
WHERE gain IS NOT NULL
GROUP BY route_id, from_stop_id, stop_id
