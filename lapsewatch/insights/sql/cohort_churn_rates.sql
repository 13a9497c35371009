-- uses: churn_labels
SELECT cohort_month, expire_date // 100 AS expire_month,
       count(DISTINCT msno) AS users_due,
       count(DISTINCT msno) FILTER (is_churn = 1) AS users_churned,
       users_churned / users_due AS churn_rate
FROM churn_labels
JOIN (SELECT msno, min(transaction_date) // 100 AS cohort_month FROM purchases GROUP BY msno)
    USING (msno)
GROUP BY cohort_month, expire_month
