-- uses: judged_lines
SELECT file_id, version_no, source_table,
       count(*) FILTER (status = 'ok') AS ok_lines,
       count(*) FILTER (status = 'field_count') AS field_count_lines,
       count(*) FILTER (status = 'bad_value') AS bad_value_lines
FROM dataset_files
LEFT JOIN judged_lines USING (file_id, version_no, source_table)
WHERE source_table IN ('train', 'members', 'transactions', 'user_logs')
GROUP BY ALL
