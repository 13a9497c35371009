-- uses: label_segments
SELECT run_id, dimension, segment,
       count(*) FILTER (is_churn = 1) AS positives,
       count(*) FILTER (is_churn = 0) AS negatives,
       (avg(mid_rank) FILTER (is_churn = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
FROM (
    SELECT *,
           (rank() OVER (PARTITION BY run_id, dimension, segment ORDER BY score)
               + count(*) OVER (PARTITION BY run_id, dimension, segment ORDER BY score)
           ) / 2 AS mid_rank
    FROM (UNPIVOT label_segments ON city, age_band, gender INTO NAME dimension VALUE segment)
    JOIN score_log USING (msno)
    WHERE score BETWEEN 0 AND 1
)
GROUP BY run_id, dimension, segment
