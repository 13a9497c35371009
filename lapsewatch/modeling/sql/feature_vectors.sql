-- uses: class_balance
SELECT msno, is_churn AS label,
       [transaction_count, total_plan_days, total_amount_paid, total_songs_completed,
        total_songs_985_completed, total_unique_songs, total_secs_played, listening_day_count,
        age_cleaned, is_male, is_female]::DOUBLE[] AS features,
       CASE is_churn WHEN 0 THEN 1
                     WHEN 1 THEN (SELECT pos_weight FROM class_balance WHERE scope = 'all')
       END AS weight
FROM feature_gaps
WHERE missing_features = ''
