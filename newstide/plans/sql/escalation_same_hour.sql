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
SELECT now.*,
       earlier.menciones_hora AS menciones_24h_antes,
       now.menciones_hora - coalesce(earlier.menciones_hora, 0) AS aumento_24h,
       now.menciones_hora / earlier.menciones_hora AS factor_crecimiento_24h
FROM hourly AS now
LEFT JOIN hourly AS earlier
  ON earlier.globaleventid = now.globaleventid AND earlier.hora = now.hora - INTERVAL 24 HOURS
