-- uses: backfill
SELECT count(*) AS days_processed,
       sum(daily_route_summaries)::BIGINT AS daily_route_summaries,
       sum(hourly_route_summaries)::BIGINT AS hourly_route_summaries
FROM backfill
