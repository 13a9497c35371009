-- uses: dated_transactions
SELECT *
FROM dated_transactions
WHERE msno IS NOT NULL AND is_cancel IS DISTINCT FROM 1 AND expiry >= made
