-- uses: roc_curve
WITH best AS (
    SELECT run_id, threshold
    FROM roc_curve
    JOIN (SELECT run_id, sum(is_churn) AS positives FROM score_pairs GROUP BY run_id) USING (run_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id
        ORDER BY true_positives / (true_positives + false_positives + positives) DESC,
                 threshold DESC
    )
)
SELECT run_id, rule_name, threshold,
       count(*) FILTER (flagged AND is_churn = 1) AS tp,
       count(*) FILTER (flagged AND is_churn = 0) AS fp,
       count(*) FILTER (NOT flagged AND is_churn = 1) AS fn,
       count(*) FILTER (NOT flagged AND is_churn = 0) AS tn,
       tp / nullif(tp + fp, 0) AS precision_rate,
       tp / nullif(tp + fn, 0) AS recall_rate,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (
    SELECT run_id, 'served' AS rule_name, 0.5::DOUBLE AS threshold, score > 0.5 AS flagged, is_churn
    FROM score_pairs
    UNION ALL
    SELECT run_id, 'best_f1', threshold, score >= threshold, is_churn
    FROM score_pairs JOIN best USING (run_id)
)
GROUP BY run_id, rule_name, threshold
