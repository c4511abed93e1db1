SELECT 'news_events' AS table_name, count(*) AS row_count FROM news_events
UNION ALL SELECT 'news_mentions', count(*) FROM news_mentions
UNION ALL SELECT 'news_gkg', count(*) FROM news_gkg
