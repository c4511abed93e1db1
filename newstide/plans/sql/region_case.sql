-- World regions of the actors' three-letter country codes.
WITH regions (region, codes) AS (
    VALUES ('Norte/Centroamérica y Caribe', 'USA CAN MEX GTM HND SLV NIC CRI PAN CUB DOM HTI JAM'),
           ('Sudamérica', 'BRA ARG CHL COL PER VEN ECU BOL PRY URY'),
           ('Europa', 'GBR FRA DEU ESP ITA PRT NLD BEL CHE AUT POL UKR RUS SWE NOR FIN DNK'),
           ('Asia', 'CHN JPN KOR PRK IND PAK BGD IDN PHL VNM THA MYS SGP'),
           ('Medio Oriente', 'IRN IRQ ISR PSE JOR LBN SYR SAU YEM ARE QAT KWT OMN TUR'),
           ('África', 'ZAF NGA KEN ETH EGY SDN SSD MAR DZA TUN GHA UGA TZA COD CMR'),
           ('Oceanía', 'AUS NZL FJI PNG')
), members AS (
    SELECT region, unnest(string_split(codes, ' ')) AS actor1countrycode FROM regions
)
SELECT coalesce(region, 'Otra/No clasificada') AS region_mundo, count(*) AS total_eventos
FROM news_events
LEFT JOIN members USING (actor1countrycode)
GROUP BY ALL
