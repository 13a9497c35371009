-- uses: dated_logs
SELECT msno, log_date,
       sum(COLUMNS('^num_'))::BIGINT,
       sum(total_secs) AS total_secs,
       sum(copies)::BIGINT AS source_rows
FROM (SELECT *, count(*) AS copies FROM dated_logs WHERE msno IS NOT NULL GROUP BY ALL)
GROUP BY msno, log_date
