-- uses: dataset_manifest
SELECT version_no,
       count(*) AS n_files,
       sum(n_bytes)::BIGINT AS total_bytes,
       count(DISTINCT digest) AS n_objects,
       count(DISTINCT digest) FILTER (first_version = version_no) AS new_objects,
       md5(string_agg(digest || ' ' || file_path || chr(10), '' ORDER BY file_path)) AS version_md5
FROM (SELECT *, min(version_no) OVER (PARTITION BY digest) AS first_version FROM dataset_manifest)
GROUP BY version_no
