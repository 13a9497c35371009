-- uses: dated_logs, purchases
SELECT log_date // 100 AS log_month,
       CASE WHEN expiry IS NULL THEN 'unpaid'
            WHEN expiry < logged THEN 'lapsed'
            ELSE 'paid' END AS coverage,
       payment_plan_days AS plan_days,
       count(*) AS log_rows,
       count(DISTINCT l.msno) AS n_users,
       coalesce(sum(total_secs) FILTER (isfinite(total_secs)), 0) AS total_secs
FROM dated_logs l
ASOF LEFT JOIN (
    SELECT * FROM purchases
    QUALIFY 1 = row_number() OVER (
        PARTITION BY msno, made ORDER BY expiry DESC, payment_plan_days DESC NULLS LAST
    )
) p ON p.msno = l.msno AND l.logged >= p.made
WHERE l.msno IS NOT NULL
GROUP BY ALL
