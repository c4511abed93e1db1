SELECT sqldate AS fecha,
       actiongeo_countrycode AS pais,
       avg(goldsteinscale) AS intensidad_promedio_conflicto,
       count(*) AS total_eventos_conflicto
FROM news_events
WHERE sqldate IS NOT NULL AND actiongeo_countrycode IS NOT NULL AND goldsteinscale < 0
GROUP BY ALL
