WITH daily AS (
    SELECT sqldate AS fecha,
           actiongeo_countrycode AS pais,
           CASE WHEN length(sqldate::VARCHAR) = 8 THEN try_strptime(sqldate::VARCHAR, '%Y%m%d')::DATE END AS day,
           avg(avgtone) AS avg_tone_diario,
           count(*) AS total_eventos
    FROM news_events
    WHERE day IS NOT NULL AND pais IS NOT NULL AND avgtone IS NOT NULL
    GROUP BY ALL
)
SELECT today.fecha,
       today.pais,
       today.avg_tone_diario,
       today.total_eventos,
       avg(recent.avg_tone_diario) AS avg_tone_movil
FROM daily AS today
JOIN daily AS recent ON recent.pais = today.pais AND today.day - recent.day BETWEEN 0 AND 6
GROUP BY ALL
