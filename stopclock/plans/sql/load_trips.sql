SELECT * EXCLUDE (is_bad),
       CASE WHEN trip_id IS NULL THEN 'missing_value'
            WHEN is_bad THEN 'bad_value'
            WHEN count(*) OVER (PARTITION BY trip_id) > 1 THEN 'repeated_key' END AS problem
FROM (
    SELECT nullif(trip_id, '') AS trip_id,
           nullif(route_id, '') AS route_id,
           nullif(service_id, '') AS service_id,
           nullif(trip_headsign, '') AS trip_headsign,
           number AS direction_id,
           direction_id <> '' AND number IS NULL AS is_bad
    FROM (
        SELECT *,
               try_cast(regexp_extract(direction_id, '^ *([+-]?[0-9]+) *$', 1) AS TINYINT) AS number
        FROM trips_txt
    )
)
