WITH timed AS (
    SELECT *,
           CASE WHEN length(mentiontimedate::VARCHAR) = 14
                THEN try_strptime(mentiontimedate::VARCHAR, '%Y%m%d%H%M%S') END AS mentioned
    FROM news_mentions
), daily AS (
    SELECT globaleventid, mentioned::DATE AS dia, count(*) AS mentions
    FROM timed
    WHERE globaleventid IS NOT NULL AND mentioned IS NOT NULL
    GROUP BY ALL
)
SELECT now.globaleventid,
       now.dia,
       now.mentions AS menciones_24h,
       one.mentions AS menciones_24h_antes,
       coalesce(two.mentions, 0) AS menciones_48h_antes,
       now.mentions - one.mentions AS aumento_24h,
       now.mentions / one.mentions AS factor_crecimiento_24h
FROM daily AS now
JOIN daily AS one ON one.globaleventid = now.globaleventid AND one.dia = now.dia - 1
LEFT JOIN daily AS two ON two.globaleventid = now.globaleventid AND two.dia = now.dia - 2
WHERE menciones_24h_antes > menciones_48h_antes AND aumento_24h > menciones_24h_antes - menciones_48h_antes
