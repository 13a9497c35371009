-- uses: judged_lines
SELECT file_id, line_no, status, v[1] AS msno, v[2]::INT AS log_date,
       v[3]::INT AS num_25, v[4]::INT AS num_50, v[5]::INT AS num_75, v[6]::INT AS num_985,
       v[7]::INT AS num_100, v[8]::INT AS num_unq, v[9]::DOUBLE AS total_secs
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS v FROM judged_lines)
WHERE source_table = 'user_logs'
