-- uses: dated_transactions, dated_logs
SELECT msno, transaction_date AS day_no, 1 AS transaction_count,
       payment_plan_days AS total_plan_days, actual_amount_paid AS total_amount_paid
FROM dated_transactions
WHERE made IS NOT NULL
UNION ALL BY NAME
SELECT msno, log_date AS day_no, num_100 AS total_songs_completed,
       num_985 AS total_songs_985_completed, total_secs AS total_secs_played,
       num_unq AS total_unique_songs, 1 AS listening_day_count
FROM dated_logs
