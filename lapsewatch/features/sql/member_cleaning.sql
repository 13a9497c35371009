SELECT msno,
       city,
       CASE WHEN bd BETWEEN 5 AND 100 THEN bd END AS age_cleaned,
       CASE WHEN gender IN ('male', 'female') THEN gender END AS gender_cleaned,
       (gender IS NOT DISTINCT FROM 'male')::INT AS is_male,
       (gender IS NOT DISTINCT FROM 'female')::INT AS is_female
FROM members
