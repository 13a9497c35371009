-- uses: delivered_files
-- The accepted data lines, each as a map from its file's titles to its fields.
WITH lines AS (
    SELECT file_path, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (
        SELECT file_path,
               string_split(replace(ltrim(content, chr(65279)), E'\r', E'\n'), E'\n') AS parts
        FROM delivered_files
    )
), split AS (
    SELECT *, [
        nullif(trim(field, '"'), '')
        FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)
    ] AS fields
    FROM lines
), headers AS (
    SELECT file_path, [lower(title) FOR title IN fields] AS titles FROM split WHERE line_no = 1
), named AS (
    SELECT tables.*, map(needed, [fields[list_position(titles, title)] FOR title IN needed]) AS f
    FROM split
    JOIN headers USING (file_path)
    JOIN (
        SELECT *, texts || wholes || reals AS needed
        FROM (
            VALUES ('train', ['msno'], ['is_churn'], []),
                   ('members', ['msno', 'gender'], ['bd'], []),
                   ('transactions', ['msno'], ['transaction_date', 'payment_plan_days'],
                    ['actual_amount_paid']),
                   ('user_logs', ['msno'], ['date', 'num_985', 'num_100', 'num_unq'],
                    ['total_secs'])
        ) kinds(source_table, texts, wholes, reals)
    ) tables ON source_table = split_part(file_path, '/', 1)
    WHERE line_no > 1 AND line <> '' AND len(fields) = len(titles)
)
SELECT source_table, f['msno'] AS msno, f
FROM named
WHERE list_bool_and([
    f[title] IS NULL
    OR regexp_full_match(f[title], '[+-]?[0-9]+') AND try_cast(f[title] AS INT) IS NOT NULL
    FOR title IN wholes
] || [
    f[title] IS NULL OR regexp_full_match(f[title], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    FOR title IN reals
])
