-- uses: feature_table
SELECT msno, is_churn, feature, CASE WHEN isfinite(v) THEN v END AS value
FROM (SELECT msno, is_churn, COLUMNS(* EXCLUDE (msno, is_churn))::DOUBLE FROM feature_table)
UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (msno, is_churn))))
