WITH daily AS (
    SELECT batch_ts::DATE AS batch_date,
           CASE WHEN goldsteinscale >= 0 THEN 'Cooperacion' ELSE 'Conflicto' END AS tipo_evento,
           count(*) AS count
    FROM news_events
    WHERE goldsteinscale IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(count) OVER (PARTITION BY tipo_evento ORDER BY batch_date NULLS FIRST)::BIGINT AS running_count
FROM daily
