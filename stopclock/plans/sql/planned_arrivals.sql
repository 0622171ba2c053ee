-- The visits that have an arrival time and delay, with the time that was planned.
SELECT *, predicted_arrival - to_seconds(arrival_delay) AS planned
FROM stop_delay_events
WHERE planned IS NOT NULL
