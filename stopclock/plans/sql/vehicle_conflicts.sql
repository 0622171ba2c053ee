-- uses: trip_run_summary
SELECT vehicle_id, a.service_date AS service_date_a, a.trip_id AS trip_id_a,
       b.service_date AS service_date_b, b.trip_id AS trip_id_b,
       date_diff('second', greatest(a.start_time, b.start_time), least(a.end_time, b.end_time))
           AS overlap_seconds
FROM trip_run_summary AS a JOIN trip_run_summary AS b USING (vehicle_id)
WHERE vehicle_id <> '' AND a.start_time IS NOT NULL AND b.start_time IS NOT NULL
  AND (a.service_date, a.trip_id) < (b.service_date, b.trip_id) AND overlap_seconds > 0
