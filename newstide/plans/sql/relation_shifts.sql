WITH weekly AS (
    SELECT least(actor1countrycode, actor2countrycode) AS pais_a,
           greatest(actor1countrycode, actor2countrycode) AS pais_b,
           date_trunc('week', try_strptime(sqldate::VARCHAR, '%Y%m%d'))::DATE AS week_start,
           count(*) AS events,
           count(*) FILTER (goldsteinscale < 0) AS conflicts,
           CASE WHEN 2 * conflicts > events THEN 'conflicto' ELSE 'diplomatica' END AS tipo_relacion
    FROM news_events
    WHERE actor1countrycode <> actor2countrycode AND goldsteinscale IS NOT NULL
      AND length(sqldate::VARCHAR) = 8 AND week_start IS NOT NULL
    GROUP BY pais_a, pais_b, week_start
)
SELECT now.*,
       coalesce(now.tipo_relacion <> past.tipo_relacion AND now.events >= 3 AND past.events >= 3, false) AS turned
FROM weekly AS now
LEFT JOIN weekly AS past
  ON past.pais_a = now.pais_a AND past.pais_b = now.pais_b AND past.week_start = now.week_start - 7
