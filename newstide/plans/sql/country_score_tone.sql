SELECT actiongeo_countrycode, avg(goldsteinscale) AS avg_goldstein, avg(avgtone) AS avg_tone, count(*) AS n_events
FROM news_events
GROUP BY ALL
