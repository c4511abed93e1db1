WITH copies AS (
    SELECT 'news_events' AS table_name, batch_ts, n FROM (SELECT *, count(*) AS n FROM news_events GROUP BY ALL)
    UNION ALL SELECT 'news_mentions', batch_ts, n FROM (SELECT *, count(*) AS n FROM news_mentions GROUP BY ALL)
    UNION ALL SELECT 'news_gkg', batch_ts, n FROM (SELECT *, count(*) AS n FROM news_gkg GROUP BY ALL)
)
SELECT table_name,
       batch_ts::DATE AS batch_date,
       sum(n)::BIGINT AS rows_before,
       count(*) AS rows_after,
       count(DISTINCT batch_ts) AS slices
FROM copies
GROUP BY ALL
