WITH timed AS (
    SELECT *,
           CASE WHEN length(mentiontimedate::VARCHAR) = 14
                THEN try_strptime(mentiontimedate::VARCHAR, '%Y%m%d%H%M%S') END AS mentioned
    FROM news_mentions
)
SELECT batch_ts::DATE AS batch_date,
       count(*) FILTER (batch_ts <= mentioned + INTERVAL 1 HOUR) AS on_time_rows,
       count(*) FILTER (batch_ts > mentioned + INTERVAL 1 HOUR) AS late_rows,
       count(*) - count(mentioned) AS invalid_rows,
       max(date_sub('second', mentioned, batch_ts)) AS max_delay_seconds
FROM timed
GROUP BY ALL
