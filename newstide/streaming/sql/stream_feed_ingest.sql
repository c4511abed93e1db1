WITH deliveries AS (
    SELECT 'news_events' AS table_name, batch_ts FROM news_events
    UNION ALL SELECT 'news_mentions', batch_ts FROM news_mentions
    UNION ALL SELECT 'news_gkg', batch_ts FROM news_gkg
)
SELECT table_name, batch_ts::DATE AS batch_date, count(*) AS row_count, count(DISTINCT batch_ts) AS slices
FROM deliveries
GROUP BY ALL
