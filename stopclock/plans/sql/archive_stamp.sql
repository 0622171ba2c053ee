SELECT DISTINCT snapshot_id,
       strftime(polled_at, '%Y%m%d') AS archive_date,
       strftime(polled_at, 'trip_updates_%Y%m%d_%H%M%S.pb.gz') AS archive_name
FROM (SELECT snapshot_id, make_timestamp(epoch_us(observed_ts)) AS polled_at FROM feed_snapshots)
