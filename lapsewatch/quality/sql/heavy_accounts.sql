SELECT source_table, msno,
       (sum(count(*)) OVER (PARTITION BY source_table))::BIGINT AS table_rows,
       count(*) AS estimated_rows
FROM (
    SELECT 'user_logs' AS source_table, msno FROM user_logs
    UNION ALL SELECT 'user_transactions', msno FROM user_transactions
    UNION ALL SELECT 'play_events', msno FROM play_events
)
WHERE msno IS NOT NULL
GROUP BY source_table, msno
QUALIFY estimated_rows * 200 >= table_rows
