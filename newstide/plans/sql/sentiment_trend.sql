SELECT sqldate AS fecha, actiongeo_countrycode AS pais, avg(avgtone) AS avg_tone_ventana, count(*) AS total_eventos
FROM news_events
WHERE sqldate IS NOT NULL AND actiongeo_countrycode IS NOT NULL AND avgtone IS NOT NULL
GROUP BY ALL
