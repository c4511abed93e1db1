WITH events_checked AS (
    SELECT count(*) AS row_count,
           count(*) - count(try_strptime(sqldate::VARCHAR, '%Y%m%d'))
                      FILTER (length(sqldate::VARCHAR) = 8) AS bad_day,
           count(*) FILTER (goldsteinscale IS NULL OR abs(goldsteinscale) > 10) AS bad_score,
           count(*) FILTER (quadclass IS NULL OR quadclass NOT IN (1, 2, 3, 4)) AS bad_quadclass,
           count(*) FILTER (NOT regexp_full_match(coalesce(actiongeo_countrycode, ''), '[A-Z]{2}')) AS bad_country,
           count(*) - count(DISTINCT globaleventid) AS repeated_id
    FROM news_events
), mentions_checked AS (
    SELECT count(*) AS row_count,
           count(*) - count(globaleventid) AS no_event_id,
           count(*) - count(try_strptime(mentiontimedate::VARCHAR, '%Y%m%d%H%M%S'))
                      FILTER (length(mentiontimedate::VARCHAR) = 14) AS bad_time
    FROM news_mentions
), gkg_checked AS (
    SELECT count(*) AS row_count,
           count(*) - count(try_strptime(date::VARCHAR, '%Y%m%d%H%M%S'))
                      FILTER (length(date::VARCHAR) = 14) AS bad_time,
           count(*) - count(DISTINCT gkgrecordid) AS repeated_id
    FROM news_gkg
)
SELECT 'news_events' AS table_name, rule, violations, row_count
FROM events_checked UNPIVOT (violations FOR rule IN (bad_day, bad_score, bad_quadclass, bad_country, repeated_id))
UNION ALL
SELECT 'news_mentions', rule, violations, row_count
FROM mentions_checked UNPIVOT (violations FOR rule IN (no_event_id, bad_time))
UNION ALL
SELECT 'news_gkg', rule, violations, row_count
FROM gkg_checked UNPIVOT (violations FOR rule IN (bad_time, repeated_id))
