SELECT msno, score_id, run_id, scored_at, score,
       (score > 0.5)::INT AS prediction,
       count(*) OVER (PARTITION BY msno) AS n_scores
FROM score_log
WHERE msno IS NOT NULL AND score BETWEEN 0 AND 1
QUALIFY 1 = row_number() OVER (PARTITION BY msno ORDER BY scored_at DESC, score_id DESC)
