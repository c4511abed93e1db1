WITH entries AS (
    SELECT goldsteinscale, actor1ethniccode AS etnia FROM news_events
    UNION ALL
    SELECT goldsteinscale, actor2ethniccode FROM news_events
)
SELECT etnia,
       count(*) AS frecuencia_conflictos,
       avg(goldsteinscale) AS intensidad_promedio_conflicto,
       min(goldsteinscale) AS maxima_intensidad_conflicto
FROM entries
WHERE goldsteinscale < 0 AND etnia <> ''
GROUP BY ALL
