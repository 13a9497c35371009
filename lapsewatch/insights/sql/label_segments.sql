SELECT msno, is_churn,
       coalesce(city::VARCHAR, 'unknown') AS city,
       CASE WHEN bd BETWEEN 5 AND 100 THEN (bd - bd % 10)::VARCHAR ELSE 'unknown' END AS age_band,
       CASE WHEN gender IN ('male', 'female') THEN gender ELSE 'unknown' END AS gender
FROM train_labels
LEFT JOIN members USING (msno)
WHERE is_churn IN (0, 1)
