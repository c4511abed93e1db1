SELECT degrees,
       least(floor(actiongeo_lat / degrees) * degrees, 90 - degrees)::INT AS south,
       least(floor(actiongeo_long / degrees) * degrees, 180 - degrees)::INT AS west,
       count(*) AS conflicts,
       avg(goldsteinscale) AS mean_score
FROM (SELECT *, unnest([1, 5, 30]) AS degrees FROM news_events)
WHERE goldsteinscale < 0 AND abs(actiongeo_lat) <= 90 AND abs(actiongeo_long) <= 180
GROUP BY ALL
