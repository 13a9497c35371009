-- uses: feature_table
SELECT 'train' AS stage, count(*) AS n_rows, count(DISTINCT msno) AS n_users FROM train_labels
UNION ALL
SELECT 'transaction_features', count(*), count(DISTINCT msno) FROM transaction_features
UNION ALL
SELECT 'usage_features', count(*), count(DISTINCT msno) FROM usage_features
UNION ALL
SELECT 'joined_transactions', count(*), count(DISTINCT msno)
FROM train_labels LEFT JOIN transaction_features USING (msno)
UNION ALL
SELECT 'joined_usage', count(*), count(DISTINCT msno)
FROM train_labels LEFT JOIN transaction_features USING (msno) LEFT JOIN usage_features USING (msno)
UNION ALL
SELECT 'joined_members', count(*), count(DISTINCT msno) FROM feature_table
