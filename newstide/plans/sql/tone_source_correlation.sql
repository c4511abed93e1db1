SELECT CASE WHEN min(avgtone) < max(avgtone) AND min(numsources) < max(numsources)
            THEN corr(avgtone, numsources) END AS correlacion_avgtone_fuentes,
       count(*) AS total_eventos_analizados,
       avg(avgtone) AS promedio_avgtone,
       avg(numsources) AS promedio_fuentes
FROM news_events
WHERE avgtone IS NOT NULL AND numsources IS NOT NULL
