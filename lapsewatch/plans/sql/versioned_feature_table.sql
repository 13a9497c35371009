-- uses: newest_rows
SELECT msno, l.f[2]::INT AS is_churn, t.* EXCLUDE (msno), u.* EXCLUDE (msno),
       CASE WHEN m.f[3]::INT BETWEEN 5 AND 100 THEN m.f[3]::INT END AS age_cleaned,
       (m.f[4] IS NOT DISTINCT FROM 'male')::INT AS is_male,
       (m.f[4] IS NOT DISTINCT FROM 'female')::INT AS is_female
FROM (SELECT msno, f FROM newest_rows WHERE source_table = 'train') l
LEFT JOIN (
    SELECT msno,
           count(f[6]) AS transaction_count,
           sum(f[2]::INT)::BIGINT AS total_plan_days,
           sum(f[4]::DOUBLE) AS total_amount_paid
    FROM newest_rows
    WHERE source_table = 'transactions'
    GROUP BY msno
) t USING (msno)
LEFT JOIN (
    SELECT msno,
           sum(f[7]::INT)::BIGINT AS total_songs_completed,
           sum(f[6]::INT)::BIGINT AS total_songs_985_completed,
           sum(f[9]::DOUBLE) AS total_secs_played,
           sum(f[8]::INT)::BIGINT AS total_unique_songs,
           count(f[2]) AS listening_day_count
    FROM newest_rows
    WHERE source_table = 'user_logs'
    GROUP BY msno
) u USING (msno)
LEFT JOIN (SELECT msno, f FROM newest_rows WHERE source_table = 'members') m USING (msno)
