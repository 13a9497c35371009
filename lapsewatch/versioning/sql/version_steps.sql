SELECT version_no AS newer, lag(version_no) OVER (ORDER BY version_no) AS older
FROM (SELECT DISTINCT version_no FROM dataset_files)
QUALIFY older IS NOT NULL
