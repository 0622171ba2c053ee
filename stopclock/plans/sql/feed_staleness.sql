SELECT DISTINCT snapshot_id,
       make_timestamp(epoch_us(observed_ts)) AS observed_at,
       epoch(date_trunc('second', observed_at))::BIGINT - header.timestamp AS age_seconds,
       coalesce(age_seconds > 300, false) AS is_stale
FROM feed_messages
WHERE decode_error IS NULL
