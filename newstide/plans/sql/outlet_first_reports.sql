WITH reports AS (
    SELECT globaleventid,
           mentionsourcename AS outlet,
           min(try_strptime(mentiontimedate::VARCHAR, '%Y%m%d%H%M%S')) AS reported
    FROM news_mentions
    WHERE outlet IS NOT NULL AND length(mentiontimedate::VARCHAR) = 14
    GROUP BY ALL
    HAVING reported IS NOT NULL
), races AS (
    SELECT globaleventid, min(reported) AS broken FROM reports GROUP BY ALL HAVING count(*) > 1
)
SELECT outlet,
       count(*) AS shared_events,
       count(*) FILTER (reported = broken) AS first_reports,
       avg(date_diff('second', broken, reported)) AS mean_delay_seconds
FROM reports
JOIN races USING (globaleventid)
GROUP BY ALL
