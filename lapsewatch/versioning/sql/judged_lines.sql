-- uses: data_lines
-- `kinds` has one letter for each column: text, int or double.
SELECT *,
       CASE WHEN len(f) <> len(kinds) THEN 'field_count'
            WHEN list_bool_and(list_transform(f, lambda field, i: field IS NULL OR CASE kinds[i]
                WHEN 'i' THEN regexp_full_match(field, '[+-]?[0-9]+')
                              AND try_cast(field AS INT) IS NOT NULL
                WHEN 'd' THEN regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                ELSE true END)) THEN 'ok'
            ELSE 'bad_value' END AS status
FROM (SELECT *, [nullif(field, '') FOR field IN string_split(line, ',')] AS f FROM data_lines)
JOIN (
    VALUES ('train', 'ti'), ('members', 'tiit'),
           ('transactions', 'tiddiiii'), ('user_logs', 'tiiiiiiid')
) tables(source_table, kinds) USING (source_table)
