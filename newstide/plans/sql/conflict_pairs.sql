SELECT least(actor1countrycode, actor2countrycode) AS pais_a,
       greatest(actor1countrycode, actor2countrycode) AS pais_b,
       count(*) AS frecuencia_conflicto,
       avg(goldsteinscale) AS intensidad_promedio_goldstein,
       min(goldsteinscale) AS mayor_intensidad_conflicto
FROM news_events
WHERE actor1countrycode <> actor2countrycode AND goldsteinscale < 0
GROUP BY ALL
