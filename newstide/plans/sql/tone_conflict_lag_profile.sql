WITH daily AS (
    SELECT actiongeo_countrycode AS pais,
           CASE WHEN length(sqldate::VARCHAR) = 8 THEN try_strptime(sqldate::VARCHAR, '%Y%m%d')::DATE END AS day,
           avg(avgtone) AS tone,
           count(*) FILTER (goldsteinscale < 0) AS conflicts
    FROM news_events
    WHERE avgtone IS NOT NULL AND goldsteinscale IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT pais, (later.day - today.day)::INT AS lag_days, today.tone, later.conflicts
    FROM daily AS today
    JOIN daily AS later USING (pais)
    WHERE lag_days BETWEEN 0 AND 7
)
SELECT pais,
       lag_days,
       count(*) AS day_pairs,
       CASE WHEN max(tone) - min(tone) > 1e-9 AND min(conflicts) < max(conflicts)
            THEN corr(tone, conflicts) END AS correlation
FROM pairs
GROUP BY ALL
