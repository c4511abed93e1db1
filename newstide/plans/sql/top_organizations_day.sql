WITH named AS (
    SELECT left(date::VARCHAR, 8) AS fecha, unnest(string_split(organizations, ';')) AS organizacion FROM news_gkg
), counted AS (
    SELECT fecha, organizacion, count(*) AS total_menciones FROM named WHERE organizacion <> '' GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY fecha ORDER BY total_menciones DESC, organizacion)::INT AS ranking
FROM counted
QUALIFY ranking <= 10
