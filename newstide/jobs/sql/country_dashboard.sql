WITH countries AS (
    SELECT actiongeo_countrycode AS pais,
           count(nummentions) AS total_eventos,
           avg(nummentions) AS razon_menciones_por_evento,
           count(sqldate) FILTER (goldsteinscale < 0) AS total_eventos_conflicto,
           avg(avgtone) FILTER (sqldate IS NOT NULL) AS tono_promedio
    FROM news_events
    WHERE pais IS NOT NULL
    GROUP BY ALL
), outlets AS (
    SELECT actiongeo_countrycode AS pais, count(DISTINCT mentionsourcename) AS outlets
    FROM news_events
    JOIN news_mentions USING (globaleventid)
    GROUP BY ALL
), leaders AS (
    SELECT actiongeo_countrycode AS pais
    FROM news_events
    WHERE sqldate IS NOT NULL AND pais IS NOT NULL
    GROUP BY sqldate, pais
    QUALIFY row_number() OVER (PARTITION BY sqldate ORDER BY count(*) DESC, pais) <= 10
)
SELECT pais,
       total_eventos,
       razon_menciones_por_evento,
       coalesce(outlets, 0) AS medios_distintos,
       total_eventos_conflicto,
       tono_promedio,
       (SELECT count(*) FROM leaders WHERE leaders.pais = countries.pais) AS dias_en_top10
FROM countries
LEFT JOIN outlets USING (pais)
WHERE total_eventos > 0
