-- uses: feature_table, feature_names
WITH cells AS MATERIALIZED (
    SELECT *
    FROM (
        SELECT row_number() OVER () AS row_no, COLUMNS(* EXCLUDE (msno))::DOUBLE
        FROM feature_table
    )
    UNPIVOT (v FOR name IN (COLUMNS(* EXCLUDE (row_no))))
    WHERE isfinite(v)
), names AS (
    SELECT feature AS name FROM feature_names UNION ALL SELECT 'is_churn'
)
SELECT column_a, column_b, count(x) AS n_rows,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN (
    SELECT a.name AS column_a, b.name AS column_b, a.v AS x, b.v AS y
    FROM cells a JOIN cells b USING (row_no)
) USING (column_a, column_b)
GROUP BY ALL
