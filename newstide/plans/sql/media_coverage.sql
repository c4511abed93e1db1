SELECT actiongeo_countrycode AS pais,
       count(*) AS total_eventos,
       sum(nummentions)::BIGINT AS total_menciones,
       avg(nummentions) AS razon_menciones_por_evento
FROM news_events
WHERE actiongeo_countrycode IS NOT NULL AND nummentions IS NOT NULL
GROUP BY ALL
