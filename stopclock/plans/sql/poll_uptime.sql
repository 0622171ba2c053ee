SELECT date_trunc('hour', polled_at) AS hour_start,
       count(*) AS polls,
       count(*) FILTER (NOT ok) AS failed_polls,
       100 * count(*) FILTER (ok) / count(*) AS success_percentage,
       count(*) FILTER (ok AND trip_updates_count = 0) AS empty_polls,
       coalesce(sum(trip_updates_count) FILTER (ok), 0)::BIGINT AS stop_rows,
       count(*) FILTER (
           ok AND trip_feed_timestamp <> TIMESTAMP '1970-01-01'
           AND date_trunc('second', polled_at) > trip_feed_timestamp + INTERVAL 300 SECOND
       ) AS stale_polls,
       quantile_cont(fetch_duration_ms, 0.5) FILTER (ok) AS median_fetch_ms,
       quantile_cont(fetch_duration_ms, 0.95) FILTER (ok) AS p95_fetch_ms
FROM (SELECT *, error_message IS NULL AS ok FROM poll_log)
GROUP BY hour_start
