SELECT unnest([
    'transaction_count', 'total_plan_days', 'total_amount_paid', 'total_songs_completed',
    'total_songs_985_completed', 'total_unique_songs', 'total_secs_played', 'listening_day_count',
    'age_cleaned', 'is_male', 'is_female'
]) AS feature
