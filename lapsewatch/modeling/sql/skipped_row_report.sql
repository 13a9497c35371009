-- uses: feature_gaps
SELECT missing_features,
       count(*) AS n_rows,
       count(DISTINCT msno) AS n_users,
       count(*) FILTER (is_churn IN (0, 1)) AS labelled,
       count(*) FILTER (is_churn = 1) AS churners,
       churners / nullif(labelled, 0) AS churn_rate
FROM feature_gaps
GROUP BY missing_features
