WITH timed AS (
    SELECT *,
           CASE WHEN length(mentiontimedate::VARCHAR) = 14
                THEN try_strptime(mentiontimedate::VARCHAR, '%Y%m%d%H%M%S') END AS mentioned
    FROM news_mentions
), hourly AS (
    SELECT globaleventid, date_trunc('hour', mentioned) AS hora, count(*) AS menciones_hora
    FROM timed
    WHERE globaleventid IS NOT NULL AND mentioned IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(menciones_hora) OVER (PARTITION BY globaleventid ORDER BY hora ROWS 23 PRECEDING)::BIGINT AS menciones_24h
FROM hourly
WHERE globaleventid IN (
    SELECT globaleventid FROM hourly GROUP BY globaleventid ORDER BY sum(menciones_hora) DESC, globaleventid LIMIT 10
)
