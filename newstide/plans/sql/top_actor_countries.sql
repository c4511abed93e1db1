SELECT actor1countrycode, count(*) AS total_events
FROM news_events
GROUP BY ALL
ORDER BY total_events DESC, actor1countrycode NULLS FIRST
LIMIT 10
