-- uses: cv_leaderboard
SELECT run_id, experiment, n_estimators, max_depth, learning_rate, subsample,
       mean_auc, auc_on_test_set, mean_auc - auc_on_test_set AS optimism
FROM cv_leaderboard
JOIN model_runs USING (run_id)
WHERE place = 1
