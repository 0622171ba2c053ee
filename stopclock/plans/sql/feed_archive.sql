-- uses: archive_stamp
SELECT DISTINCT archive_stamp.*,
       octet_length(payload) AS payload_bytes, sha256(payload) AS payload_sha256
FROM archive_stamp JOIN feed_snapshots USING (snapshot_id)
WHERE payload IS NOT NULL
