SELECT * EXCLUDE (is_bad),
       CASE WHEN route_id IS NULL THEN 'missing_value'
            WHEN is_bad THEN 'bad_value'
            WHEN count(*) OVER (PARTITION BY route_id) > 1 THEN 'repeated_key' END AS problem
FROM (
    SELECT nullif(route_id, '') AS route_id,
           nullif(route_short_name, '') AS route_short_name,
           nullif(route_long_name, '') AS route_long_name,
           number AS route_type,
           route_type <> '' AND number IS NULL AS is_bad
    FROM (
        SELECT *, try_cast(regexp_extract(route_type, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS number
        FROM routes_txt
    )
)
