-- uses: named_csv_rows
SELECT msno, l.f['is_churn']::INT AS is_churn, t.* EXCLUDE (msno), u.* EXCLUDE (msno),
       CASE WHEN m.f['bd']::INT BETWEEN 5 AND 100 THEN m.f['bd']::INT END AS age_cleaned,
       (m.f['gender'] IS NOT DISTINCT FROM 'male')::INT AS is_male,
       (m.f['gender'] IS NOT DISTINCT FROM 'female')::INT AS is_female
FROM (SELECT msno, f FROM named_csv_rows WHERE source_table = 'train') l
LEFT JOIN (
    SELECT msno,
           count(f['transaction_date']) AS transaction_count,
           sum(f['payment_plan_days']::INT)::BIGINT AS total_plan_days,
           sum(f['actual_amount_paid']::DOUBLE) AS total_amount_paid
    FROM named_csv_rows
    WHERE source_table = 'transactions'
    GROUP BY msno
) t USING (msno)
LEFT JOIN (
    SELECT msno,
           sum(f['num_100']::INT)::BIGINT AS total_songs_completed,
           sum(f['num_985']::INT)::BIGINT AS total_songs_985_completed,
           sum(f['total_secs']::DOUBLE) AS total_secs_played,
           sum(f['num_unq']::INT)::BIGINT AS total_unique_songs,
           count(f['date']) AS listening_day_count
    FROM named_csv_rows
    WHERE source_table = 'user_logs'
    GROUP BY msno
) u USING (msno)
LEFT JOIN (SELECT msno, f FROM named_csv_rows WHERE source_table = 'members') m USING (msno)
