WITH themed AS (
    SELECT left(date::VARCHAR, 4) AS anio, locations, unnest(string_split(themes, ';')) AS tema FROM news_gkg
), placed AS (
    SELECT anio, tema, regexp_extract(unnest(string_split(locations, ';')), '#([A-Z]{2})#', 1) AS country_code
    FROM themed
), counted AS (
    SELECT coalesce(region_mundo, 'No clasificada') AS region_mundo, anio, tema, count(*) AS frecuencia
    FROM placed
    LEFT JOIN country_regions USING (country_code)
    WHERE tema <> '' AND country_code <> ''
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY region_mundo, anio ORDER BY frecuencia DESC, tema)::INT AS ranking
FROM counted
QUALIFY ranking <= 10
