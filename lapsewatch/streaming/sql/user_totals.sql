-- uses: transaction_features, usage_features
SELECT *
FROM transaction_features
FULL JOIN usage_features USING (msno)
WHERE msno IS NOT NULL
