WITH numbers AS (
    SELECT *, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$' AS pattern,
           try_cast(regexp_extract(stop_lat, pattern, 1) AS DOUBLE) AS lat,
           try_cast(regexp_extract(stop_lon, pattern, 1) AS DOUBLE) AS lon
    FROM stops_txt
)
SELECT * EXCLUDE (is_bad),
       CASE WHEN stop_id IS NULL THEN 'missing_value'
            WHEN is_bad THEN 'bad_value'
            WHEN count(*) OVER (PARTITION BY stop_id) > 1 THEN 'repeated_key' END AS problem
FROM (
    SELECT nullif(stop_id, '') AS stop_id,
           nullif(stop_name, '') AS stop_name,
           CASE WHEN isfinite(lat) THEN lat END AS stop_lat,
           CASE WHEN isfinite(lon) THEN lon END AS stop_lon,
           (stop_lat <> '' AND isfinite(lat) IS NOT TRUE)
               OR (stop_lon <> '' AND isfinite(lon) IS NOT TRUE) AS is_bad
    FROM numbers
)
