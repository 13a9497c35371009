-- uses: delivered_files
SELECT file_path, strlen(content) AS n_bytes, md5(content) AS digest,
       digest[:2] || '/' || digest[3:] AS object_path
FROM delivered_files
