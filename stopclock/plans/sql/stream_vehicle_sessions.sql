-- uses: feed_flatten
WITH marked AS (
    SELECT *, observed_at - lag(observed_at) OVER (PARTITION BY vehicle_id ORDER BY observed_at)
              > INTERVAL 1800 SECOND AS is_break
    FROM feed_flatten WHERE vehicle_id <> ''
), numbered AS (
    SELECT *,
           count(*) FILTER (is_break) OVER (PARTITION BY vehicle_id ORDER BY observed_at) AS spell
    FROM marked
)
SELECT vehicle_id, min(observed_at) AS session_start, max(observed_at) AS session_end,
       count(DISTINCT snapshot_id) AS polls, count(*) AS stop_rows,
       count(*) FILTER (arrival_delay > 300) AS late_rows
FROM numbered
GROUP BY vehicle_id, spell
