-- uses: dated_transactions
SELECT msno,
       count(*) AS n_transactions,
       count(*) FILTER (is_cancel = 1) AS cancel_count,
       avg(is_auto_renew) FILTER (is_auto_renew IN (0, 1)) AS auto_renew_share,
       coalesce(sum(plan_list_price - actual_amount_paid) FILTER (
           is_cancel = 0 AND isfinite(plan_list_price) AND isfinite(actual_amount_paid)
           AND plan_list_price > actual_amount_paid
       ), 0) AS total_discount,
       max(transaction_date) AS last_transaction_date,
       max(is_cancel) FILTER (recency = 1) AS last_is_cancel,
       (max(expiry) FILTER (recency = 1) - DATE '2017-02-28')::INT AS days_to_expiry
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY msno
        ORDER BY made DESC, is_cancel DESC NULLS LAST, membership_expire_date DESC NULLS LAST
    ) AS recency
    FROM dated_transactions
    WHERE msno IS NOT NULL AND made <= DATE '2017-02-28'
)
GROUP BY msno
