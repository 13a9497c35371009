WITH files AS (
    SELECT md5(csv_text) AS digest, strlen(csv_text) AS n_bytes, version_no,
           dense_rank() OVER (ORDER BY version_no DESC) <= 2 AS is_kept
    FROM dataset_files
)
SELECT digest, n_bytes, max(version_no) AS last_version,
       count(*) FILTER (is_kept) AS kept_files, NOT bool_or(is_kept) AS can_be_freed
FROM files
GROUP BY digest, n_bytes
