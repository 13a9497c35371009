-- uses: purchases, churn_labels
SELECT payment_plan_days AS plan_days,
       is_auto_renew,
       count(*) AS expiries,
       sum(is_churn)::BIGINT AS churned,
       avg(is_churn) AS churn_rate
FROM churn_labels
JOIN (
    SELECT msno, membership_expire_date AS expire_date, payment_plan_days, is_auto_renew
    FROM purchases
    QUALIFY 1 = row_number() OVER (
        PARTITION BY msno, expiry
        ORDER BY made DESC, payment_plan_days DESC NULLS LAST, is_auto_renew DESC NULLS LAST
    )
) USING (msno, expire_date)
GROUP BY ALL
