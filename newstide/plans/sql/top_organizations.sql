SELECT org, count(*) AS mentions
FROM (SELECT unnest(string_split(organizations, ';')) AS org FROM news_gkg)
WHERE org <> ''
GROUP BY ALL
ORDER BY mentions DESC, org
LIMIT 10
