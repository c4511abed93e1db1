WITH listings AS (
    SELECT fetched_at,
           CASE WHEN regexp_full_match(words[1], '[0-9]+') THEN try_cast(words[1] AS BIGINT) END AS size,
           lower(words[2]) AS md5,
           words[3] AS url
    FROM (SELECT fetched_at, regexp_split_to_array(trim(line, ' ' || chr(9)), '[ \t]+') AS words FROM feed_index)
    WHERE len(words) = 3
)
SELECT *,
       CASE WHEN contains(lower(url), '.export.') OR contains(lower(url), 'events') THEN 'events'
            WHEN contains(lower(url), 'gkg') THEN 'gkg'
            WHEN contains(lower(url), 'mentions') THEN 'mentions' END AS feed
FROM listings
WHERE feed IS NOT NULL
