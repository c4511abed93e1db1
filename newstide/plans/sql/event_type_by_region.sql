SELECT coalesce(region_mundo, 'No clasificada') AS region_mundo, eventrootcode, count(*) AS total_eventos
FROM news_events
LEFT JOIN country_regions ON country_code = actiongeo_countrycode
WHERE actiongeo_countrycode IS NOT NULL AND eventrootcode IS NOT NULL
GROUP BY ALL
