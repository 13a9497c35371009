SELECT run_id, grid_name, n_estimators, max_depth, learning_rate, subsample, fold
FROM (
    SELECT *
    FROM model_runs
    JOIN (
        VALUES ('local', [100, 300, 500], [5, 10, 15], [0, 1, 2, 3]),
               ('cluster', [100, 300, 500, 700], [5, 7, 10], [0, 1, 2])
    ) grids(grid_name, tree_counts, depths, folds) USING (grid_name),
    unnest(tree_counts) a(n_estimators),
    unnest(depths) b(max_depth),
    unnest([0.1, 0.05, 0.01]::DOUBLE[]) c(learning_rate),
    unnest([0.8, 1.0]::DOUBLE[]) d(subsample),
    unnest(folds) e(fold)
    WHERE run_status <> 'FINISHED'
)
ANTI JOIN (SELECT * FROM cv_trials WHERE auc BETWEEN 0 AND 1)
    USING (run_id, n_estimators, max_depth, learning_rate, subsample, fold)
