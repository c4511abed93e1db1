WITH themed AS (
    SELECT documentidentifier, unnest(string_split(themes, ';')) AS tema FROM news_gkg
), counted AS (
    SELECT actiongeo_countrycode AS pais, tema, count(DISTINCT documentidentifier) AS articles
    FROM news_events
    JOIN news_mentions USING (globaleventid)
    JOIN themed ON documentidentifier = mentionidentifier
    WHERE goldsteinscale < 0 AND pais IS NOT NULL AND documentidentifier <> '' AND tema <> ''
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY pais ORDER BY articles DESC, tema)::INT AS ranking
FROM counted
QUALIFY ranking <= 10
