WITH dated AS (
    SELECT try_strptime(date::VARCHAR, '%Y%m%d%H%M%S')::DATE AS day, themes
    FROM news_gkg
    WHERE length(date::VARCHAR) = 14
), themed AS (
    SELECT day, unnest(list_distinct(string_split(themes, ';'))) AS tema FROM dated
), daily AS (
    SELECT day, tema, count(*) AS articles FROM themed WHERE day IS NOT NULL AND tema <> '' GROUP BY ALL
), covered AS (
    SELECT DISTINCT day FROM dated
), history AS (
    SELECT now.day, count(*) AS days_before
    FROM covered AS now JOIN covered AS past ON now.day - past.day BETWEEN 1 AND 7
    GROUP BY ALL
), compared AS (
    SELECT now.day, now.tema, now.articles, coalesce(sum(past.articles), 0)::BIGINT AS articles_week_before
    FROM daily AS now
    LEFT JOIN daily AS past ON past.tema = now.tema AND now.day - past.day BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT strftime(day, '%Y%m%d')::INT AS fecha,
       tema,
       articles,
       articles_week_before,
       days_before,
       row_number() OVER (
           PARTITION BY day ORDER BY days_before * articles - articles_week_before DESC, tema
       )::INT AS ranking
FROM compared JOIN history USING (day)
WHERE days_before * articles > articles_week_before
QUALIFY ranking <= 10
