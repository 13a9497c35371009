SELECT msno,
       coalesce(l.n, 0) AS label_rows,
       coalesce(m.n, 0) AS member_rows,
       coalesce(l.variants, 0) AS label_variants,
       coalesce(m.variants, 0) AS member_variants,
       coalesce(l.n, 0) * coalesce(m.n, 1) AS feature_rows
FROM (
    SELECT msno, count(*) AS n, count(DISTINCT [is_churn]) AS variants
    FROM train_labels
    GROUP BY msno
) l
FULL JOIN (
    SELECT msno, count(*) AS n, count(DISTINCT (city, bd, gender)) AS variants
    FROM members
    GROUP BY msno
) m USING (msno)
WHERE l.n > 1 OR m.n > 1
