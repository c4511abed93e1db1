WITH daily AS (
    SELECT avg(avgtone) AS tone, count(*) FILTER (goldsteinscale < 0) AS conflicts
    FROM news_events
    WHERE sqldate IS NOT NULL AND avgtone IS NOT NULL AND goldsteinscale IS NOT NULL
    GROUP BY sqldate
)
SELECT CASE WHEN max(tone) - min(tone) > 1e-9 AND min(conflicts) < max(conflicts)
            THEN corr(tone, conflicts) END AS correlacion_tono_conflictos_ventana,
       count(*) AS total_ventanas_analizadas
FROM daily
