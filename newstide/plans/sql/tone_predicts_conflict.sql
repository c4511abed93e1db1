WITH daily AS (
    SELECT sqldate,
           CASE WHEN length(sqldate::VARCHAR) = 8 THEN try_strptime(sqldate::VARCHAR, '%Y%m%d')::DATE END AS day,
           avg(avgtone) AS tone,
           count(*) FILTER (goldsteinscale < 0) AS conflicts
    FROM news_events
    WHERE day IS NOT NULL AND avgtone IS NOT NULL AND goldsteinscale IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT today.tone, tomorrow.conflicts FROM daily AS today JOIN daily AS tomorrow ON tomorrow.day = today.day + 1
)
SELECT CASE WHEN max(tone) - min(tone) > 1e-9 AND min(conflicts) < max(conflicts)
            THEN corr(tone, conflicts) END AS correlacion_tono_hoy_conflicto_manana,
       count(*) AS total_datos_analizados
FROM pairs
