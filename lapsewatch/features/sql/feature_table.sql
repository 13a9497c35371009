-- uses: labelled_members, transaction_features, usage_features
SELECT msno, is_churn, t.* EXCLUDE (msno), u.* EXCLUDE (msno), age_cleaned, is_male, is_female
FROM labelled_members
LEFT JOIN transaction_features t USING (msno)
LEFT JOIN usage_features u USING (msno)
