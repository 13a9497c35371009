SELECT file_id, version_no, source_table, file_path,
       strlen(csv_text) AS n_bytes, md5(csv_text) AS digest
FROM dataset_files
