SELECT sqldate AS fecha,
       actiongeo_countrycode AS pais,
       count(*) AS total_eventos_noticiosos,
       row_number() OVER (PARTITION BY sqldate ORDER BY count(*) DESC, actiongeo_countrycode)::INT AS ranking
FROM news_events
WHERE sqldate IS NOT NULL AND actiongeo_countrycode IS NOT NULL
GROUP BY sqldate, actiongeo_countrycode
QUALIFY ranking <= 10
