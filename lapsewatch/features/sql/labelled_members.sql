-- uses: member_cleaning
SELECT msno, is_churn, age_cleaned,
       coalesce(is_male, 0) AS is_male,
       coalesce(is_female, 0) AS is_female
FROM train_labels
LEFT JOIN member_cleaning USING (msno)
