-- uses: version_steps, data_lines
SELECT newer AS version_no, source_table, split_part(line, ',', 1) AS msno,
       sum(greatest(surplus, 0))::BIGINT AS lines_added,
       sum(greatest(-surplus, 0))::BIGINT AS lines_removed
FROM (
    SELECT newer, source_table, line,
           count(*) FILTER (version_no = newer) - count(*) FILTER (version_no = older) AS surplus
    FROM data_lines
    JOIN version_steps ON version_no IN (older, newer)
    GROUP BY newer, source_table, line
)
WHERE surplus <> 0
GROUP BY ALL
