SELECT gap_start, gap_end,
       epoch(gap_end - gap_start) AS gap_seconds,
       count(error_message) AS failed_polls,
       CASE WHEN failed_polls > 0 THEN 'failing' ELSE 'silent' END AS cause
FROM (
    SELECT polled_at AS gap_start, lead(polled_at) OVER (ORDER BY polled_at) AS gap_end
    FROM poll_log WHERE error_message IS NULL
    QUALIFY gap_end > gap_start + INTERVAL 300 SECOND
)
LEFT JOIN poll_log ON polled_at > gap_start AND polled_at < gap_end
GROUP BY gap_start, gap_end
