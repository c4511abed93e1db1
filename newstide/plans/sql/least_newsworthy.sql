SELECT actiongeo_countrycode AS pais, count(*) AS total_eventos
FROM news_events
WHERE actiongeo_countrycode IS NOT NULL
GROUP BY ALL
ORDER BY total_eventos, pais
LIMIT 10
