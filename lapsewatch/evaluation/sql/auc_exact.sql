-- uses: score_pairs
SELECT run_id,
       count(*) FILTER (is_churn = 1) AS positives,
       count(*) FILTER (is_churn = 0) AS negatives,
       (avg(mid_rank) FILTER (is_churn = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
FROM (
    SELECT *,
           (rank() OVER (PARTITION BY run_id ORDER BY score)
               + count(*) OVER (PARTITION BY run_id ORDER BY score)) / 2 AS mid_rank
    FROM score_pairs
)
GROUP BY run_id
