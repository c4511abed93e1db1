WITH named AS (
    SELECT left(date::VARCHAR, 8) AS fecha, unnest(string_split(persons, ';')) AS persona FROM news_gkg
), counted AS (
    SELECT fecha, persona, count(*) AS total_menciones FROM named WHERE persona <> '' GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY fecha ORDER BY total_menciones DESC, persona)::INT AS ranking
FROM counted
QUALIFY ranking <= 10
