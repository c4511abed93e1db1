SELECT theme, count(*) AS freq
FROM (SELECT unnest(string_split(themes, ';')) AS theme FROM news_gkg)
WHERE theme <> ''
GROUP BY ALL
ORDER BY freq DESC, theme
LIMIT 10
