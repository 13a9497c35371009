-- uses: version_steps
WITH changes AS (
    SELECT newer AS version_no, file_path, o.csv_text AS old_text, n.csv_text AS new_text
    FROM (SELECT * FROM dataset_files JOIN version_steps ON version_no = older) o
    FULL JOIN (SELECT * FROM dataset_files JOIN version_steps ON version_no = newer) n
        USING (newer, file_path)
    WHERE o.csv_text IS DISTINCT FROM n.csv_text
)
SELECT version_no, file_path,
       CASE WHEN old_text IS NULL THEN 'added'
            WHEN new_text IS NULL THEN 'removed'
            ELSE 'modified' END AS change_kind,
       strlen(old_text) AS old_bytes,
       strlen(new_text) AS new_bytes,
       change_kind <> 'modified' AND EXISTS (
           SELECT 1 FROM changes other
           WHERE other.version_no = c.version_no
             AND other.old_text IS NOT DISTINCT FROM c.new_text
             AND other.new_text IS NOT DISTINCT FROM c.old_text
       ) AS is_move
FROM changes c
