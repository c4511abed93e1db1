WITH named AS (
    SELECT DISTINCT gkgrecordid, unnest(string_split(organizations, ';')) AS org FROM news_gkg
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY org) AS records FROM named WHERE org <> ''
)
SELECT a.org AS org_a, b.org AS org_b, count(*) AS shared_records, a.records AS records_a, b.records AS records_b
FROM counted AS a
JOIN counted AS b ON a.gkgrecordid = b.gkgrecordid AND a.org < b.org
GROUP BY ALL
HAVING count(*) >= 2
