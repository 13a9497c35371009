-- uses: labelled_members
WITH deliveries(delivery_no, last_day) AS (VALUES (1, 20170131), (2, 20170228), (3, 2147483647))
SELECT delivery_no, msno, is_churn,
       t.* EXCLUDE (delivery_no, msno), u.* EXCLUDE (delivery_no, msno),
       age_cleaned, is_male, is_female
FROM (SELECT * FROM deliveries, labelled_members)
LEFT JOIN (
    SELECT delivery_no, msno,
           count(transaction_date) AS transaction_count,
           sum(payment_plan_days)::BIGINT AS total_plan_days,
           sum(actual_amount_paid) AS total_amount_paid
    FROM user_transactions
    JOIN deliveries ON coalesce(transaction_date, 0) <= last_day
    GROUP BY ALL
) t USING (delivery_no, msno)
LEFT JOIN (
    SELECT delivery_no, msno,
           sum(num_100)::BIGINT AS total_songs_completed,
           sum(num_985)::BIGINT AS total_songs_985_completed,
           sum(total_secs) AS total_secs_played,
           sum(num_unq)::BIGINT AS total_unique_songs,
           count(log_date) AS listening_day_count
    FROM user_logs
    JOIN deliveries ON coalesce(log_date, 0) <= last_day
    GROUP BY ALL
) u USING (delivery_no, msno)
