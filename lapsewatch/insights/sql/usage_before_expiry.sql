-- uses: churn_labels, dated_logs
SELECT expire_date // 100 AS expire_month, is_churn, days_before::INT AS days_before,
       count(*) AS n_expiries, count(heard.logged) AS n_active,
       n_active / n_expiries AS active_share, coalesce(sum(seconds), 0) AS total_secs
FROM (SELECT *, unnest(range(1, 61)) AS days_before FROM churn_labels) expiries
LEFT JOIN (
    SELECT msno, logged, sum(total_secs) FILTER (isfinite(total_secs)) AS seconds
    FROM dated_logs
    GROUP BY ALL
) heard
    ON heard.msno = expiries.msno
    AND logged = strptime(expire_date::VARCHAR, '%Y%m%d')::DATE - days_before::INT
GROUP BY 1, 2, 3
