-- uses: feature_table
SELECT *, array_to_string(list_sort([
    CASE WHEN transaction_count IS NULL THEN 'transaction_count' END,
    CASE WHEN total_plan_days IS NULL THEN 'total_plan_days' END,
    CASE WHEN isnan(total_amount_paid) IS NOT false THEN 'total_amount_paid' END,
    CASE WHEN total_songs_completed IS NULL THEN 'total_songs_completed' END,
    CASE WHEN total_songs_985_completed IS NULL THEN 'total_songs_985_completed' END,
    CASE WHEN total_unique_songs IS NULL THEN 'total_unique_songs' END,
    CASE WHEN isnan(total_secs_played) IS NOT false THEN 'total_secs_played' END,
    CASE WHEN listening_day_count IS NULL THEN 'listening_day_count' END,
    CASE WHEN age_cleaned IS NULL THEN 'age_cleaned' END
]).list_filter(lambda name: name IS NOT NULL), ',') AS missing_features
FROM feature_table
