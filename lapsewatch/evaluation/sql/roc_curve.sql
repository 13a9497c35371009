-- uses: score_pairs
SELECT DISTINCT run_id, score AS threshold,
       (sum(is_churn) OVER downwards)::BIGINT AS true_positives,
       (sum(1 - is_churn) OVER downwards)::BIGINT AS false_positives,
       true_positives / nullif(sum(is_churn) OVER (PARTITION BY run_id), 0) AS tpr,
       false_positives / nullif(sum(1 - is_churn) OVER (PARTITION BY run_id), 0) AS fpr,
       true_positives / (true_positives + false_positives) AS precision_rate
FROM score_pairs
WINDOW downwards AS (PARTITION BY run_id ORDER BY score DESC)
