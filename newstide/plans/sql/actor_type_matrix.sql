SELECT actor1type1code AS actor_origen, actor2type1code AS actor_destino, count(*) AS frecuencia_interaccion
FROM news_events
WHERE actor1type1code IN ('GOV', 'MIL', 'REB', 'OPP', 'COP', 'MED', 'BUS', 'CVL', 'NGO')
  AND actor2type1code IN ('GOV', 'MIL', 'REB', 'OPP', 'COP', 'MED', 'BUS', 'CVL', 'NGO')
GROUP BY ALL
