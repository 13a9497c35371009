-- uses: feature_values
SELECT feature, (1 + 10 * smaller // n)::INT AS decile,
       count(*) AS n_rows,
       sum(is_churn)::BIGINT AS churners,
       avg(is_churn) AS churn_rate,
       min(v) AS min_value,
       max(v) AS max_value
FROM (
    SELECT feature, is_churn, round(value, 3) AS v,
           rank() OVER (PARTITION BY feature ORDER BY v) - 1 AS smaller,
           count(*) OVER (PARTITION BY feature) AS n
    FROM feature_values
    WHERE is_churn IN (0, 1) AND value IS NOT NULL
      AND feature IN ('total_songs_completed', 'total_unique_songs', 'total_secs_played')
)
GROUP BY ALL
