-- The stop times without a problem, with their clocks as seconds.
-- uses: load_stop_times
SELECT * EXCLUDE (problem, arrival, departure),
       arrival[1] * 3600 + arrival[2] * 60 + arrival[3] AS arrives,
       departure[1] * 3600 + departure[2] * 60 + departure[3] AS leaves
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN string_split(arrival_time, ':')::INTEGER[] END AS arrival,
           CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN string_split(departure_time, ':')::INTEGER[] END AS departure
    FROM load_stop_times WHERE problem IS NULL
)
