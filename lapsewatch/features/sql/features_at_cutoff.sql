-- uses: labelled_members, dated_activity
SELECT msno, is_churn, totals.* EXCLUDE (msno), age_cleaned, is_male, is_female
FROM labelled_members
LEFT JOIN (
    SELECT msno,
           sum(transaction_count)::BIGINT AS transaction_count,
           sum(total_plan_days)::BIGINT AS total_plan_days,
           sum(total_amount_paid) AS total_amount_paid,
           sum(total_songs_completed)::BIGINT AS total_songs_completed,
           sum(total_songs_985_completed)::BIGINT AS total_songs_985_completed,
           sum(total_secs_played) AS total_secs_played,
           sum(total_unique_songs)::BIGINT AS total_unique_songs,
           sum(listening_day_count)::BIGINT AS listening_day_count
    FROM dated_activity
    WHERE day_no <= 20170228
    GROUP BY msno
) totals USING (msno)
