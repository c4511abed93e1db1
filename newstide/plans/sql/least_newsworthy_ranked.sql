SELECT actiongeo_countrycode AS pais,
       count(*) AS total_eventos,
       row_number() OVER (ORDER BY count(*), actiongeo_countrycode)::INT AS ranking
FROM news_events
WHERE actiongeo_countrycode IS NOT NULL
GROUP BY actiongeo_countrycode
QUALIFY ranking <= 10
