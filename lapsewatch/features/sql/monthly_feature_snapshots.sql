-- uses: dated_activity
SELECT snapshot_month, msno,
       sum(transaction_count)::BIGINT AS transaction_count,
       sum(total_plan_days)::BIGINT AS total_plan_days,
       sum(total_amount_paid) AS total_amount_paid,
       sum(total_songs_completed)::BIGINT AS total_songs_completed,
       sum(total_songs_985_completed)::BIGINT AS total_songs_985_completed,
       sum(total_secs_played) AS total_secs_played,
       sum(total_unique_songs)::BIGINT AS total_unique_songs,
       sum(listening_day_count)::BIGINT AS listening_day_count
FROM unnest([201610, 201611, 201612, 201701, 201702, 201703]) months(snapshot_month)
JOIN dated_activity ON day_no // 100 <= snapshot_month
WHERE msno IS NOT NULL
GROUP BY snapshot_month, msno
