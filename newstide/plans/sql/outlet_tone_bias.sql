WITH reports AS (
    SELECT globaleventid, mentionsourcename AS outlet, avg(mentiondoctone) AS tone
    FROM news_mentions
    WHERE mentiondoctone IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT own.globaleventid, own.outlet, own.tone, avg(other.tone) AS rest
    FROM reports AS own
    JOIN reports AS other ON other.globaleventid = own.globaleventid AND other.outlet <> own.outlet
    GROUP BY ALL
)
SELECT outlet, count(*) AS shared_events, avg(tone) AS mean_tone, avg(tone - rest) AS tone_bias
FROM compared
GROUP BY ALL
