SELECT quadclass,
       CASE quadclass
           WHEN 1 THEN 'Verbal Cooperation'
           WHEN 2 THEN 'Material Cooperation'
           WHEN 3 THEN 'Verbal Conflict'
           WHEN 4 THEN 'Material Conflict'
       END AS label,
       count(*) AS count
FROM news_events
GROUP BY ALL
