-- uses: cv_leaderboard
SELECT model_runs.* EXCLUDE (grid_name), n_estimators, max_depth, learning_rate, subsample,
       (SELECT count(*) FROM cv_trials WHERE run_id = model_runs.run_id) AS n_trials
FROM model_runs
LEFT JOIN (SELECT * FROM cv_leaderboard WHERE place = 1) USING (run_id)
