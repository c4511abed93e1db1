WITH entries AS (
    SELECT actiongeo_countrycode, goldsteinscale, actor1religion1code AS religion FROM news_events
    UNION ALL
    SELECT actiongeo_countrycode, goldsteinscale, actor2religion1code FROM news_events
)
SELECT coalesce(region_mundo, 'No clasificada') AS region_mundo,
       religion,
       count(*) AS total_eventos_conflicto,
       avg(goldsteinscale) AS intensidad_promedio_conflicto
FROM entries
LEFT JOIN country_regions ON country_code = actiongeo_countrycode
WHERE goldsteinscale < 0 AND actiongeo_countrycode IS NOT NULL AND religion IS NOT NULL
GROUP BY ALL
