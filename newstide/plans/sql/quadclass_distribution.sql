SELECT quadclass, count(*) AS count FROM news_events GROUP BY ALL
