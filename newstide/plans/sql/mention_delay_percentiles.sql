WITH delays AS (
    SELECT batch_ts::DATE AS batch_date,
           date_sub('second', try_strptime(mentiontimedate::VARCHAR, '%Y%m%d%H%M%S'), batch_ts) AS seconds
    FROM news_mentions
    WHERE length(mentiontimedate::VARCHAR) = 14 AND seconds IS NOT NULL
), listed AS (
    SELECT batch_date, count(*) AS mentions, list(ceil(seconds / 60)::BIGINT ORDER BY seconds) AS minutes
    FROM delays
    GROUP BY ALL
)
SELECT batch_date,
       mentions,
       minutes[(50 * mentions + 99) // 100] AS median_minutes,
       minutes[(95 * mentions + 99) // 100] AS p95_minutes,
       minutes[(99 * mentions + 99) // 100] AS p99_minutes,
       minutes[mentions] AS max_minutes
FROM listed
