-- uses: feature_gaps
WITH filled AS (
    SELECT *, (SELECT quantile_disc(age_cleaned, 0.5) FROM feature_table) AS median_age
    FROM feature_gaps
)
SELECT msno, is_churn,
       coalesce(transaction_count, 0) AS transaction_count,
       coalesce(total_plan_days, 0) AS total_plan_days,
       coalesce(nullif(total_amount_paid, 'NaN'), 0) AS total_amount_paid,
       coalesce(total_songs_completed, 0) AS total_songs_completed,
       coalesce(total_songs_985_completed, 0) AS total_songs_985_completed,
       coalesce(nullif(total_secs_played, 'NaN'), 0) AS total_secs_played,
       coalesce(total_unique_songs, 0) AS total_unique_songs,
       coalesce(listening_day_count, 0) AS listening_day_count,
       coalesce(age_cleaned, median_age) AS age_cleaned,
       is_male, is_female,
       (len(regexp_extract_all(missing_features, '[^,]+')) - (median_age IS NULL)::INT)::INT
           AS n_imputed
FROM filled
