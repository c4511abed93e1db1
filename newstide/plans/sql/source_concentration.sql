WITH shares AS (
    SELECT pais, mentionsourcename AS outlet, count(*) / sum(count(*)) OVER (PARTITION BY pais) AS share
    FROM news_mentions
    JOIN (SELECT DISTINCT globaleventid, actiongeo_countrycode AS pais FROM news_events) USING (globaleventid)
    WHERE pais IS NOT NULL AND mentionsourcename IS NOT NULL
    GROUP BY pais, outlet
)
SELECT pais,
       count(*) AS outlets,
       1 / sum(share * share) AS effective_outlets,
       first(outlet ORDER BY share DESC, outlet) AS largest_outlet,
       max(share) AS largest_share
FROM shares
GROUP BY ALL
