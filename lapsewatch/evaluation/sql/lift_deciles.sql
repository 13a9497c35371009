-- uses: score_pairs
SELECT run_id, (1 + 10 * higher // n)::INT AS decile,
       count(*) AS n_pairs,
       sum(is_churn)::BIGINT AS positives,
       min(score) AS min_score,
       avg(is_churn) / nullif(max(churners / n), 0) AS lift,
       max(reached) / nullif(max(churners), 0) AS captured
FROM (
    SELECT *,
           rank() OVER (run ORDER BY score DESC) - 1 AS higher,
           sum(is_churn) OVER (run ORDER BY score DESC) AS reached,
           sum(is_churn) OVER run AS churners,
           count(*) OVER run AS n
    FROM score_pairs
    WINDOW run AS (PARTITION BY run_id)
)
GROUP BY ALL
