-- uses: request_validation
SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) AS n_requests,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       count(*) FILTER (status = 'invalid') AS n_invalid,
       count(*) FILTER (status = 'valid' AND n_features < 11) AS n_incomplete,
       count(*) FILTER (n_features = 11) AS n_scorable
FROM (
    SELECT request_id, status,
           list_count([*COLUMNS(* EXCLUDE (request_id, status, bad_fields))]) AS n_features
    FROM request_validation
)
JOIN (SELECT DISTINCT request_id, received_at FROM score_requests) USING (request_id)
GROUP BY ALL
