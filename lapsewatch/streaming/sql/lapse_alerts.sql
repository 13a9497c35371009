-- uses: churn_labels
SELECT a.msno, expire_date, alert_date, min(transaction_date) AS returned_on
FROM (
    SELECT *,
           strftime(strptime(expire_date::VARCHAR, '%Y%m%d')::DATE + 31, '%Y%m%d')::INT
               AS alert_date
    FROM churn_labels
    WHERE is_churn = 1
) a
LEFT JOIN purchases p ON p.msno = a.msno AND p.transaction_date >= a.alert_date
GROUP BY ALL
