WITH delivered AS (
    SELECT *, max(batch_ts::DATE) OVER () - batch_ts::DATE < 7 AS recent FROM news_events
)
SELECT sqldate AS fecha,
       actiongeo_countrycode AS pais,
       avg(goldsteinscale) AS intensidad_promedio_conflicto,
       count(*) AS total_eventos_conflicto,
       CASE WHEN bool_and(recent) THEN 'inserted' WHEN bool_or(recent) THEN 'updated' ELSE 'kept' END AS action
FROM delivered
WHERE sqldate IS NOT NULL AND actiongeo_countrycode IS NOT NULL AND goldsteinscale < 0
GROUP BY ALL
