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
), paired AS (
    SELECT now.*, earlier.menciones_hora AS mentions, date_diff('hour', earlier.hora, now.hora) AS hours_ago
    FROM hourly AS now
    JOIN hourly AS earlier USING (globaleventid)
    WHERE hours_ago BETWEEN 0 AND 47
)
SELECT globaleventid,
       hora,
       menciones_hora,
       (sum(mentions) FILTER (hours_ago < 24))::BIGINT AS menciones_24h,
       (sum(mentions) FILTER (hours_ago >= 24))::BIGINT AS menciones_24h_antes,
       menciones_24h - coalesce(menciones_24h_antes, 0) AS aumento_24h,
       menciones_24h / menciones_24h_antes AS factor_crecimiento_24h
FROM paired
GROUP BY globaleventid, hora, menciones_hora
