WITH listings AS (
    SELECT fetched_at,
           CASE WHEN regexp_full_match(words[1], '[0-9]+') THEN try_cast(words[1] AS BIGINT) END AS size,
           lower(words[2]) AS md5,
           words[3] AS url
    FROM (SELECT fetched_at, regexp_split_to_array(trim(line, ' ' || chr(9)), '[ \t]+') AS words FROM feed_index)
    WHERE len(words) = 3
), measured AS (
    SELECT url, fetched_at, octet_length(content) AS actual_size, md5(content) AS actual_md5 FROM feed_archives
)
SELECT *,
       CASE WHEN EXISTS (FROM listings AS l WHERE l.url = m.url AND size = actual_size AND md5 = actual_md5)
            THEN 'ok'
            WHEN url IN (SELECT url FROM listings) THEN 'mismatch'
            ELSE 'unlisted' END AS status
FROM measured AS m
UNION ALL
SELECT DISTINCT url, NULL, NULL, NULL, 'missing' FROM listings ANTI JOIN feed_archives USING (url)
