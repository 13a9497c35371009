-- uses: feature_values, feature_names
SELECT feature,
       count(*) FILTER (is_churn = 1) AS positives,
       count(*) FILTER (is_churn = 0) AS negatives,
       (avg(mid_rank) FILTER (is_churn = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
FROM feature_names
LEFT JOIN (
    SELECT feature, is_churn, round(value, 3) AS score,
           (rank() OVER (PARTITION BY feature ORDER BY score)
               + count(*) OVER (PARTITION BY feature ORDER BY score)) / 2 AS mid_rank
    FROM feature_values
    WHERE is_churn IN (0, 1) AND value IS NOT NULL
) USING (feature)
GROUP BY feature
