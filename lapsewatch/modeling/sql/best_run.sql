SELECT experiment, run_id, auc_on_test_set, model_path,
       count(*) OVER (PARTITION BY experiment) AS n_candidates
FROM model_runs
WHERE run_status = 'FINISHED' AND model_path IS NOT NULL AND auc_on_test_set BETWEEN 0 AND 1
QUALIFY 1 = row_number() OVER (
    PARTITION BY experiment ORDER BY auc_on_test_set DESC, started_at DESC, run_id
)
