WITH timed AS (
    SELECT *,
           CASE WHEN length(mentiontimedate::VARCHAR) = 14
                THEN try_strptime(mentiontimedate::VARCHAR, '%Y%m%d%H%M%S') END AS mentioned
    FROM news_mentions
), windows AS (
    SELECT globaleventid, date_trunc('hour', mentioned) - to_hours(unnest(range(24))) AS window_start
    FROM timed
    WHERE globaleventid IS NOT NULL AND mentioned IS NOT NULL
)
SELECT globaleventid, window_start, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS menciones_24h
FROM windows
GROUP BY ALL
