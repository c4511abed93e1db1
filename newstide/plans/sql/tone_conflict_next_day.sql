WITH daily AS (
    SELECT sqldate,
           CASE WHEN length(sqldate::VARCHAR) = 8 THEN try_strptime(sqldate::VARCHAR, '%Y%m%d')::DATE END AS day,
           avg(avgtone) AS tone,
           count(*) FILTER (goldsteinscale < 0) AS conflicts
    FROM news_events
    WHERE day IS NOT NULL AND avgtone IS NOT NULL AND goldsteinscale IS NOT NULL
    GROUP BY ALL
)
SELECT today.sqldate AS fecha,
       today.tone AS tono_promedio_hoy,
       today.conflicts AS conflictos_hoy,
       tomorrow.conflicts AS conflictos_manana
FROM daily AS today
LEFT JOIN daily AS tomorrow ON tomorrow.day = today.day + 1
