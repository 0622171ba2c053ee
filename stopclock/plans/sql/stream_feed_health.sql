-- uses: feed_staleness
SELECT time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(observed_ts))) - to_minutes(back)
           AS window_start,
       count(*) AS polls,
       count(decode_error) AS failed_polls,
       count(*) FILTER (is_stale) AS stale_polls,
       count(*) FILTER (decode_error IS NULL AND coalesce(len(entity), 0) = 0) AS empty_polls,
       coalesce(sum(len(entity)) FILTER (decode_error IS NULL), 0)::BIGINT AS entities
FROM (
    SELECT *, unnest([0, 5, 10]) AS back
    FROM (SELECT DISTINCT ON (snapshot_id) * FROM feed_messages)
)
LEFT JOIN feed_staleness USING (snapshot_id)
GROUP BY window_start
