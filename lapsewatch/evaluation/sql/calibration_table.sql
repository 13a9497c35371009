-- uses: score_pairs
SELECT run_id,
       len([edge FOR edge IN range(1, 10) IF edge / 10 <= score])::INT AS score_bin,
       count(*) AS n_pairs,
       avg(score) AS mean_score,
       avg(is_churn) AS churn_rate,
       avg((score - is_churn) ** 2) AS brier
FROM score_pairs
GROUP BY run_id, score_bin
