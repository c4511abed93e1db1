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
), onsets AS (
    SELECT globaleventid, hora
    FROM hourly AS now
    ANTI JOIN hourly AS earlier
      ON earlier.globaleventid = now.globaleventid AND earlier.hora = now.hora - INTERVAL 1 HOUR
    WHERE menciones_hora >= 100
), covered AS (
    SELECT onsets.*,
           mentionsourcename AS outlet,
           mentiondoctone,
           count(*) OVER (PARTITION BY onsets.globaleventid, hora, mentionsourcename) AS outlet_mentions
    FROM onsets
    JOIN timed ON timed.globaleventid = onsets.globaleventid AND date_trunc('hour', mentioned) = hora
), latest AS (
    SELECT DISTINCT ON (globaleventid) globaleventid, actiongeo_countrycode AS pais, goldsteinscale
    FROM news_events
    ORDER BY globaleventid, dateadded DESC, goldsteinscale NULLS LAST, pais NULLS LAST
)
SELECT globaleventid,
       hora,
       count(*) AS menciones_en_hora,
       count(DISTINCT outlet) AS medios_distintos,
       first(outlet ORDER BY outlet_mentions DESC, outlet) FILTER (outlet IS NOT NULL) AS medio_principal,
       avg(mentiondoctone) AS tono_promedio,
       pais,
       goldsteinscale
FROM covered
LEFT JOIN latest USING (globaleventid)
GROUP BY ALL
