SELECT *,
       CASE WHEN transaction_date BETWEEN 10000000 AND 99999999
            THEN try_strptime(transaction_date::VARCHAR, '%Y%m%d')::DATE END AS made,
       CASE WHEN membership_expire_date BETWEEN 10000000 AND 99999999
            THEN try_strptime(membership_expire_date::VARCHAR, '%Y%m%d')::DATE END AS expiry
FROM user_transactions
