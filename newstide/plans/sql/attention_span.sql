WITH timed AS (
    SELECT globaleventid, date_trunc('hour', try_strptime(mentiontimedate::VARCHAR, '%Y%m%d%H%M%S')) AS hora
    FROM news_mentions
    WHERE globaleventid IS NOT NULL AND length(mentiontimedate::VARCHAR) = 14 AND hora IS NOT NULL
), listed AS (
    SELECT globaleventid, count(*) AS mentions, list(hora ORDER BY hora) AS hours FROM timed GROUP BY ALL
)
SELECT globaleventid,
       mentions,
       hours[1] AS first_hour,
       date_diff('hour', first_hour, hours[(mentions + 1) // 2]) AS hours_to_half,
       date_diff('hour', first_hour, hours[(9 * mentions + 9) // 10]) AS hours_to_nine_tenths,
       date_diff('hour', first_hour, hours[mentions]) AS hours_to_last
FROM listed
