-- uses: data_lines
SELECT version_no, source_table,
       count(line) AS n_lines,
       (coalesce(sum(('0x' || md5(line)[:15])::BIGINT), 0) % (1::BIGINT << 60))::BIGINT
           AS fingerprint
FROM dataset_files
LEFT JOIN data_lines USING (file_id, version_no, source_table)
GROUP BY ALL
