SELECT * EXCLUDE (lines)
FROM (
    SELECT *, lines[1] AS header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT * EXCLUDE (csv_text),
               string_split(replace(replace(csv_text, E'\r\n', E'\n'), E'\r', E'\n'), E'\n')
                   AS lines
        FROM dataset_files
    )
)
WHERE line_no > 1 AND line <> ''
