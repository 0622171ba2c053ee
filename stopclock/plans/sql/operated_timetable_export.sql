WITH timed AS (
    SELECT *,
           floor(epoch(coalesce(predicted_arrival, predicted_departure)) - epoch(service_date))::BIGINT AS arrives,
           floor(epoch(coalesce(predicted_departure, predicted_arrival)) - epoch(service_date))::BIGINT AS leaves
    FROM stop_delay_events WHERE trip_id <> '' AND route_id <> '' AND stop_id <> ''
), raised AS (
    SELECT trip_id, stop_id, strftime(service_date, '%Y%m%d') AS service_id,
           first(route_id) OVER run AS route_id, row_number() OVER run AS position,
           greatest(arrives, max(greatest(arrives, leaves))
               OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS arrival,
           max(greatest(arrives, leaves)) OVER run AS departure
    FROM timed WHERE arrives BETWEEN 0 AND 359999 AND leaves BETWEEN 0 AND 359999
    WINDOW run AS (PARTITION BY trip_id, service_date ORDER BY stop_sequence, stop_id)
    QUALIFY count(*) OVER (PARTITION BY trip_id, service_date) > 1
)
SELECT service_id || ':' || trip_id AS trip_id, position::INT AS stop_sequence,
       service_id, route_id, stop_id,
       printf('%02d:%02d:%02d', arrival // 3600, arrival // 60 % 60, arrival % 60) AS arrival_time,
       printf('%02d:%02d:%02d', departure // 3600, departure // 60 % 60, departure % 60) AS departure_time
FROM raised
