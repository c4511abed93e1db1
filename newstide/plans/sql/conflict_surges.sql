WITH daily AS (
    SELECT sqldate AS fecha,
           try_strptime(sqldate::VARCHAR, '%Y%m%d')::DATE AS day,
           actiongeo_countrycode AS pais,
           count(*) AS events,
           count(*) FILTER (goldsteinscale < 0) AS conflicts
    FROM news_events
    WHERE goldsteinscale IS NOT NULL AND length(sqldate::VARCHAR) = 8
    GROUP BY ALL
), compared AS (
    SELECT now.fecha, now.pais, now.events, now.conflicts, (sum(past.conflicts) + 1) / (sum(past.events) + 2) AS usual
    FROM daily AS now
    JOIN daily AS past ON past.pais = now.pais AND now.day - past.day BETWEEN 1 AND 28
    GROUP BY ALL
    HAVING sum(past.events) >= 20
)
SELECT fecha,
       pais,
       events,
       conflicts,
       events * usual AS expected_conflicts,
       (conflicts - expected_conflicts) / sqrt(expected_conflicts * (1 - usual)) AS z_score
FROM compared
WHERE conflicts >= 3 AND z_score >= 2
