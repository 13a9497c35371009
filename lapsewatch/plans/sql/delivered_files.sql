SELECT file_path, string_agg(block_text || E'\n', '' ORDER BY block_no, block_id) AS content
FROM raw_csv_blocks
GROUP BY file_path
