-- uses: dataset_manifest
WITH leaves AS (
    SELECT version_no, md5(file_path)[:4] AS prefix, count(*) AS n_files,
           sum(n_bytes)::BIGINT AS total_bytes,
           md5(string_agg(digest || ' ' || file_path || E'\n', '' ORDER BY file_path, digest))
               AS tree_md5
    FROM dataset_manifest
    GROUP BY 1, 2
), branches AS (
    SELECT version_no, leaves.prefix[:2] AS prefix, sum(n_files)::BIGINT AS n_files,
           sum(total_bytes)::BIGINT AS total_bytes,
           md5(string_agg(tree_md5 || ' ' || leaves.prefix || E'\n', '' ORDER BY leaves.prefix))
               AS tree_md5
    FROM leaves
    GROUP BY 1, 2
)
FROM leaves
UNION ALL FROM branches
UNION ALL
SELECT version_no, '', sum(n_files)::BIGINT, sum(total_bytes)::BIGINT,
       md5(string_agg(tree_md5 || ' ' || prefix || E'\n', '' ORDER BY prefix))
FROM branches
GROUP BY 1
