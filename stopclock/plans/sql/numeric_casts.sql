WITH texts(table_name, column_name, text) AS (
    SELECT 'routes', 'route_type', route_type FROM routes_txt
    UNION ALL SELECT 'stops', 'stop_lat', stop_lat FROM stops_txt
    UNION ALL SELECT 'stops', 'stop_lon', stop_lon FROM stops_txt
    UNION ALL SELECT 'trips', 'direction_id', direction_id FROM trips_txt
    UNION ALL SELECT 'stop_times', 'stop_sequence', stop_sequence FROM stop_times_txt
    UNION ALL SELECT 'calendar_dates', 'exception_type', exception_type FROM calendar_dates_txt
), matched AS (
    SELECT *, regexp_extract(text, '^ *([+-]?[0-9]+) *$', 1) AS whole,
           regexp_extract(text, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1)
               AS fraction
    FROM texts WHERE text <> ''
)
SELECT table_name, column_name, text,
       CASE WHEN table_name = 'trips' THEN try_cast(whole AS TINYINT)
            WHEN table_name <> 'stops' THEN try_cast(whole AS INTEGER)
            WHEN isfinite(try_cast(fraction AS DOUBLE)) THEN try_cast(fraction AS DOUBLE)
       END AS value,
       count(*) AS row_count
FROM matched
GROUP BY ALL
