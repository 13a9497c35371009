-- uses: dated_transactions, dated_logs
SELECT rule_name, n_rows, n_rows - n_kept AS n_violations
FROM (
    SELECT 'label', count(*), count(*) FILTER (is_churn IN (0, 1)) FROM train_labels
    UNION ALL
    SELECT 'age', count(*), count(*) FILTER (bd BETWEEN 5 AND 100) FROM members
    UNION ALL
    SELECT 'gender', count(*), count(*) FILTER (gender IN ('male', 'female')) FROM members
    UNION ALL
    SELECT 'transaction_key', count(*), count(msno) FROM user_transactions
    UNION ALL
    SELECT 'transaction_dates', count(*), count(expiry - made) FROM dated_transactions
    UNION ALL
    SELECT 'transaction_amount', count(*),
           count(*) FILTER (isfinite(actual_amount_paid) AND actual_amount_paid >= 0)
    FROM user_transactions
    UNION ALL
    SELECT 'log_key', count(*), count(msno) FROM user_logs
    UNION ALL
    SELECT 'log_date', count(*), (SELECT count(*) FROM dated_logs) FROM user_logs
    UNION ALL
    SELECT 'log_seconds', count(*), count(*) FILTER (total_secs BETWEEN 0 AND 86400) FROM user_logs
    UNION ALL
    SELECT 'log_grain', count(*), count(*) FILTER (nth = 1 OR msno IS NULL OR log_date IS NULL)
    FROM (SELECT *, row_number() OVER (PARTITION BY msno, log_date) AS nth FROM user_logs)
) rules(rule_name, n_rows, n_kept)
