SELECT DISTINCT * FROM news_mentions
