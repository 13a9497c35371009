SELECT run_id, msno, scored_at, score, is_churn
FROM score_log
JOIN train_labels USING (msno)
WHERE score BETWEEN 0 AND 1 AND is_churn IN (0, 1)
