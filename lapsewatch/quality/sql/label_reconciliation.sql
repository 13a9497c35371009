-- uses: churn_labels
SELECT msno, given_label, derived_label, expire_date,
       CASE WHEN given_label = derived_label THEN 'agree'
            WHEN given_label <> derived_label THEN 'differ'
            WHEN given_label IS NULL THEN 'derived_only'
            ELSE 'given_only' END AS verdict
FROM (
    SELECT msno, max(is_churn) AS given_label
    FROM train_labels
    WHERE is_churn IN (0, 1)
    GROUP BY msno
)
FULL JOIN (
    SELECT msno, is_churn AS derived_label, expire_date
    FROM churn_labels
    WHERE expire_date >= 20170201
    QUALIFY expire_date = max(expire_date) OVER (PARTITION BY msno)
) USING (msno)
