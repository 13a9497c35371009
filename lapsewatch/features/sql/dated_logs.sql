SELECT *, try_strptime(log_date::VARCHAR, '%Y%m%d')::DATE AS logged
FROM user_logs
WHERE log_date BETWEEN 10000000 AND 99999999 AND logged IS NOT NULL
