-- uses: placed_stops
WITH cells AS (
    SELECT floor(lat * 128)::INTEGER AS cell_y, floor(lon * 128)::INTEGER AS cell_x,
           count(*) AS observations,
           count(*) FILTER (arrival_delay > 300) AS late_count,
           count(DISTINCT stop_id) AS unique_stops,
           avg(arrival_delay) AS avg_delay_seconds
    FROM stop_delay_events JOIN placed_stops USING (stop_id)
    WHERE arrival_delay IS NOT NULL
    GROUP BY cell_y, cell_x
)
SELECT cell.*, 100 * sum(near.late_count) / sum(near.observations) AS area_late_percentage
FROM cells AS cell
JOIN cells AS near ON abs(near.cell_y - cell.cell_y) <= 1 AND abs(near.cell_x - cell.cell_x) <= 1
GROUP BY ALL
