SELECT msno,
       count(transaction_date) AS transaction_count,
       sum(payment_plan_days)::BIGINT AS total_plan_days,
       sum(actual_amount_paid) AS total_amount_paid
FROM user_transactions
GROUP BY msno
