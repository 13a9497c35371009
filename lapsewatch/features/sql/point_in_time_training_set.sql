-- uses: churn_labels, dated_activity
SELECT l.msno, expire_date, is_churn,
       sum(transaction_count)::BIGINT AS transaction_count,
       sum(total_plan_days)::BIGINT AS total_plan_days,
       sum(total_amount_paid) AS total_amount_paid,
       sum(total_songs_completed)::BIGINT AS total_songs_completed,
       sum(total_songs_985_completed)::BIGINT AS total_songs_985_completed,
       sum(total_secs_played) AS total_secs_played,
       sum(total_unique_songs)::BIGINT AS total_unique_songs,
       sum(listening_day_count)::BIGINT AS listening_day_count
FROM churn_labels l
LEFT JOIN dated_activity a ON a.msno = l.msno AND a.day_no < l.expire_date
GROUP BY l.msno, expire_date, is_churn
