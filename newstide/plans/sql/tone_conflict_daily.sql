SELECT sqldate AS fecha,
       avg(avgtone) AS tono_promedio_ventana,
       count(*) FILTER (goldsteinscale < 0) AS conflictos_ventana,
       count(*) AS total_eventos_ventana
FROM news_events
WHERE sqldate IS NOT NULL AND avgtone IS NOT NULL AND goldsteinscale IS NOT NULL
GROUP BY ALL
