WITH latest AS (
    SELECT run_id, msno, score, is_churn, (score > 0.5) = (is_churn = 1) AS is_right
    FROM score_log
    JOIN (
        SELECT msno, max(is_churn) AS is_churn
        FROM train_labels
        WHERE is_churn IN (0, 1)
        GROUP BY msno
    ) USING (msno)
    WHERE score BETWEEN 0 AND 1
    QUALIFY 1 = row_number() OVER (PARTITION BY run_id, msno ORDER BY scored_at DESC, score_id DESC)
), shared AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, a.is_churn,
           a.is_right AS a_right, b.is_right AS b_right,
           (rank() OVER (runs ORDER BY a.score)
               + count(*) OVER (runs ORDER BY a.score)) / 2 AS a_rank,
           (rank() OVER (runs ORDER BY b.score)
               + count(*) OVER (runs ORDER BY b.score)) / 2 AS b_rank
    FROM latest a
    JOIN latest b ON a.msno = b.msno AND a.run_id < b.run_id
    WINDOW runs AS (PARTITION BY a.run_id, b.run_id)
)
SELECT run_a, run_b,
       count(*) AS n_users,
       count(*) FILTER (a_right AND NOT b_right) AS only_a_right,
       count(*) FILTER (b_right AND NOT a_right) AS only_b_right,
       (avg(a_rank) FILTER (is_churn = 1) - (sum(is_churn) + 1) / 2)
           / nullif(sum(1 - is_churn), 0) AS auc_a,
       (avg(b_rank) FILTER (is_churn = 1) - (sum(is_churn) + 1) / 2)
           / nullif(sum(1 - is_churn), 0) AS auc_b
FROM shared
GROUP BY run_a, run_b
