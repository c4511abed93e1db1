SELECT CASE WHEN goldsteinscale >= 0 THEN 'Cooperacion' ELSE 'Conflicto' END AS tipo_evento, count(*) AS count
FROM news_events
WHERE goldsteinscale IS NOT NULL
GROUP BY ALL
