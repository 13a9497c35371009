-- uses: feature_gaps
SELECT scope,
       count(missing_features) AS n_rows,
       count(*) FILTER (is_churn = 0) AS negatives,
       count(*) FILTER (is_churn = 1) AS positives,
       n_rows - negatives - positives AS unlabelled,
       negatives / nullif(positives, 0) AS pos_weight
FROM unnest(['all', 'complete']) scopes(scope)
LEFT JOIN feature_gaps ON scope = 'all' OR missing_features = ''
GROUP BY scope
