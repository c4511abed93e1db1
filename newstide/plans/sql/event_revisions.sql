WITH versions AS (
    SELECT DISTINCT ON (globaleventid, dateadded) globaleventid, dateadded, nummentions, avgtone
    FROM news_events
    ORDER BY globaleventid, dateadded, nummentions DESC NULLS LAST, avgtone DESC NULLS LAST
)
SELECT globaleventid,
       row_number() OVER in_order::INT AS version,
       dateadded,
       lead(dateadded) OVER in_order AS superseded_at,
       nummentions,
       avgtone,
       nummentions::BIGINT - lag(nummentions) OVER in_order AS mentions_change,
       avgtone - lag(avgtone) OVER in_order AS tone_change
FROM versions
WINDOW in_order AS (PARTITION BY globaleventid ORDER BY dateadded)
QUALIFY count(*) OVER (PARTITION BY globaleventid) > 1
