WITH timed AS (
    SELECT *,
           CASE WHEN length(mentiontimedate::VARCHAR) = 14
                THEN try_strptime(mentiontimedate::VARCHAR, '%Y%m%d%H%M%S') END AS mentioned
    FROM news_mentions
), hourly AS (
    SELECT globaleventid, date_trunc('hour', mentioned) AS hora, count(*) AS menciones_hora
    FROM timed
    WHERE globaleventid IS NOT NULL
      AND mentioned BETWEEN batch_ts - INTERVAL 1 HOUR AND batch_ts + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT globaleventid, hora, menciones_hora AS menciones_en_hora
FROM hourly AS now
ANTI JOIN hourly AS earlier
  ON earlier.globaleventid = now.globaleventid AND earlier.hora = now.hora - INTERVAL 1 HOUR
WHERE menciones_hora >= 100
