SELECT * EXCLUDE (is_missing),
       CASE WHEN trip_id IS NULL OR stop_id IS NULL OR is_missing THEN 'missing_value'
            WHEN stop_sequence IS NULL THEN 'bad_value'
            WHEN count(*) OVER (PARTITION BY trip_id, stop_sequence) > 1 THEN 'repeated_key'
       END AS problem
FROM (
    SELECT nullif(trip_id, '') AS trip_id,
           try_cast(regexp_extract(stop_sequence, '^ *([+-]?[0-9]+) *$', 1) AS INT)
               AS stop_sequence,
           nullif(stop_id, '') AS stop_id,
           nullif(arrival_time, '') AS arrival_time,
           nullif(departure_time, '') AS departure_time,
           coalesce(stop_times_txt.stop_sequence, '') = '' AS is_missing
    FROM stop_times_txt
)
