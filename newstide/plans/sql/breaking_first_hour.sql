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
SELECT globaleventid, hora, menciones_hora AS menciones_en_hora, 0::BIGINT AS menciones_hora_anterior
FROM hourly
QUALIFY hora = min(hora) OVER (PARTITION BY globaleventid)
