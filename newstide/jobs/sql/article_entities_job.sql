WITH records AS (
    SELECT DISTINCT gkgrecordid, date, sourcecommonname, tone, themes, persons, organizations, locations FROM news_gkg
), lists AS (
    SELECT *,
           unnest(['theme', 'person', 'organization', 'location']) AS kind,
           unnest([themes, persons, organizations, locations]) AS packed
    FROM records
), pieces AS (
    SELECT *, list_filter(string_split(packed, ';'), lambda piece: piece <> '') AS pieces FROM lists
), entities AS (
    SELECT *, unnest(pieces) AS value, generate_subscripts(pieces, 1)::INT AS position FROM pieces
), numbers AS (
    SELECT *,
           list_transform(
               [split_part(value, '#', 5), split_part(value, '#', 6), split_part(tone, ',', 1)],
               lambda field: CASE WHEN regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                   AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
           ) AS numbers
    FROM entities
)
SELECT gkgrecordid,
       kind,
       position,
       value,
       CASE WHEN kind = 'location' THEN nullif(regexp_extract(value, '#([A-Z]{2})#', 1), '') END AS country_code,
       CASE WHEN kind = 'location' THEN numbers[1] END AS latitude,
       CASE WHEN kind = 'location' THEN numbers[2] END AS longitude,
       CASE WHEN length(date::VARCHAR) = 14 THEN try_strptime(date::VARCHAR, '%Y%m%d%H%M%S') END AS article_ts,
       sourcecommonname,
       numbers[3] AS article_tone
FROM numbers
