SELECT actiongeo_countrycode AS pais,
       count(DISTINCT mentionsourcename) AS medios_distintos,
       count(*) AS total_menciones,
       count(DISTINCT globaleventid) AS total_eventos,
       medios_distintos / total_eventos AS indice_diversidad_fuentes
FROM news_mentions
JOIN news_events USING (globaleventid)
WHERE mentionsourcename IS NOT NULL AND actiongeo_countrycode IS NOT NULL
GROUP BY pais
