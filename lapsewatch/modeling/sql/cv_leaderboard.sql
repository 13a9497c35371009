WITH settings AS (
    SELECT run_id, n_estimators, max_depth, learning_rate, subsample,
           count(*) FILTER (auc BETWEEN 0 AND 1) AS n_folds,
           avg(auc) FILTER (auc BETWEEN 0 AND 1) AS mean_auc
    FROM (
        SELECT * FROM cv_trials
        QUALIFY 1 = row_number() OVER (
            PARTITION BY run_id, n_estimators, max_depth, learning_rate, subsample, fold
            ORDER BY finished_at DESC, trial_id DESC
        )
    )
    GROUP BY ALL
)
SELECT settings.*,
       CASE WHEN n_folds = run_folds THEN row_number() OVER (
           PARTITION BY run_id
           ORDER BY n_folds DESC, round(mean_auc, 9) DESC,
                    n_estimators, max_depth, learning_rate, subsample
       ) END::INT AS place
FROM settings
JOIN (SELECT run_id, count(DISTINCT fold) AS run_folds FROM cv_trials GROUP BY run_id)
    USING (run_id)
