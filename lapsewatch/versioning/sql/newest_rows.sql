-- uses: judged_lines
SELECT *, f[1] AS msno
FROM judged_lines
WHERE status = 'ok' AND version_no = (SELECT max(version_no) FROM dataset_files)
