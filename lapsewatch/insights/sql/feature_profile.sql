-- uses: feature_values
SELECT is_churn, feature,
       count(value) AS n_values,
       count(*) - count(value) AS n_missing,
       min(value) AS min_value,
       max(value) AS max_value,
       avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value,
       median(value) AS median_value
FROM feature_values
WHERE is_churn IN (0, 1)
GROUP BY ALL
