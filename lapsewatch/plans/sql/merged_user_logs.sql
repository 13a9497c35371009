-- uses: daily_usage_rollup
SELECT msno, log_date,
       sum(COLUMNS('^num_'))::BIGINT,
       sum(total_secs) AS total_secs,
       max(merge_action) AS merge_action
FROM (
    SELECT *, 'inserted' AS merge_action FROM daily_usage_rollup
    UNION ALL
    SELECT *, 'updated' FROM user_logs SEMI JOIN daily_usage_rollup USING (msno, log_date)
)
GROUP BY msno, log_date
UNION ALL
SELECT *, 'kept' FROM user_logs ANTI JOIN daily_usage_rollup USING (msno, log_date)
