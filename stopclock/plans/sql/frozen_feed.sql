SELECT trip_feed_timestamp, min(polled_at) AS first_seen, max(polled_at) AS last_seen,
       count(*) AS polls, epoch(last_seen - first_seen) AS frozen_seconds
FROM poll_log
WHERE error_message IS NULL AND trip_feed_timestamp <> TIMESTAMP '1970-01-01'
GROUP BY trip_feed_timestamp
HAVING frozen_seconds > 300
