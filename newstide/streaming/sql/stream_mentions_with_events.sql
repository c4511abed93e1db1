WITH timed AS (
    SELECT *,
           CASE WHEN length(mentiontimedate::VARCHAR) = 14
                THEN try_strptime(mentiontimedate::VARCHAR, '%Y%m%d%H%M%S') END AS mentioned
    FROM news_mentions
), dated AS (
    SELECT *,
           CASE WHEN length(dateadded::VARCHAR) = 14
                THEN try_strptime(dateadded::VARCHAR, '%Y%m%d%H%M%S') END AS published
    FROM news_events
)
SELECT globaleventid,
       published AS event_ts,
       mentioned AS mention_ts,
       mentionsourcename,
       actiongeo_countrycode AS pais,
       goldsteinscale
FROM timed
JOIN dated USING (globaleventid)
WHERE mentioned BETWEEN published AND published + INTERVAL 24 HOURS
  AND mentioned BETWEEN timed.batch_ts - INTERVAL 24 HOURS AND timed.batch_ts + INTERVAL 24 HOURS
  AND published BETWEEN dated.batch_ts - INTERVAL 24 HOURS AND dated.batch_ts + INTERVAL 24 HOURS
