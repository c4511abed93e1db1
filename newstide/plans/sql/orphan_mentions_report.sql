WITH arrivals AS (
    SELECT globaleventid, min(batch_ts) AS arrived FROM news_events GROUP BY ALL
)
SELECT batch_ts::DATE AS batch_date,
       count(*) FILTER (globaleventid IS NULL) AS without_id,
       count(globaleventid) FILTER (arrived IS NULL) AS orphaned,
       count(*) FILTER (batch_ts < arrived) AS before_event,
       count(*) FILTER (batch_ts >= arrived) AS matched,
       count(DISTINCT globaleventid) FILTER (arrived IS NULL) AS orphaned_events
FROM news_mentions
LEFT JOIN arrivals USING (globaleventid)
GROUP BY ALL
