-- uses: data_lines
WITH headers AS (
    SELECT file_id, version_no, source_table, string_split(first_line, ',') AS names
    FROM (
        SELECT *,
               regexp_replace(regexp_extract(csv_text, '^[^\r\n]*'), '^\x{FEFF}', '') AS first_line
        FROM dataset_files
    )
    WHERE first_line <> ''
), fields AS (
    SELECT h.version_no, h.source_table,
           unnest(names) AS column_name, unnest(string_split(line, ',')) AS field
    FROM headers h
    LEFT JOIN data_lines l ON l.file_id = h.file_id AND len(string_split(line, ',')) = len(names)
), tested AS (
    SELECT *, nullif(field, '') AS v, regexp_full_match(v, '[+-]?[0-9]+') AS whole FROM fields
)
SELECT version_no, source_table, column_name,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN bool_and(whole) AND count(try_cast(v AS INT)) = count(v) THEN 'int'
            WHEN bool_and(whole) AND count(try_cast(v AS BIGINT)) = count(v) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
                THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(v) AS n_values,
       count(field) - count(v) AS n_empty
FROM tested
GROUP BY ALL
