SELECT actor1countrycode AS pais_origen,
       actor2countrycode AS pais_destino,
       CASE WHEN goldsteinscale >= 0 THEN 'diplomatica' ELSE 'conflicto' END AS tipo_relacion,
       count(*) AS peso_arista,
       avg(goldsteinscale) AS goldstein_promedio
FROM news_events
WHERE actor1countrycode <> actor2countrycode AND goldsteinscale IS NOT NULL
GROUP BY ALL
