WITH deliveries AS (
    SELECT 'news_events' AS table_name, batch_ts FROM news_events
    UNION ALL SELECT 'news_mentions', batch_ts FROM news_mentions
    UNION ALL SELECT 'news_gkg', batch_ts FROM news_gkg
), present AS (
    SELECT DISTINCT table_name, time_bucket(INTERVAL 15 MINUTES, batch_ts) AS slice FROM deliveries
)
SELECT table_name,
       slice + INTERVAL 15 MINUTES AS gap_start,
       lead(slice) OVER (PARTITION BY table_name ORDER BY slice) - INTERVAL 15 MINUTES AS gap_end,
       date_diff('minute', gap_start, gap_end) // 15 + 1 AS missing_slices
FROM present
QUALIFY gap_start <= gap_end
