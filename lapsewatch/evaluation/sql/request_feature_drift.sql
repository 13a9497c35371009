-- uses: feature_values, request_validation
WITH base AS (
    SELECT feature, list(round(value, 3) ORDER BY value) AS base_values, count(*) AS n_base
    FROM feature_values
    WHERE value IS NOT NULL
    GROUP BY feature
), cuts AS (
    SELECT DISTINCT feature, base_values[(k * n_base + 9) // 10] AS high
    FROM base, range(1, 10) tenths(k)
    UNION ALL
    SELECT feature, 'Infinity'::DOUBLE FROM base
), bins AS (
    SELECT *, count(*) OVER (PARTITION BY feature) AS n_bins,
           lag(high, 1, '-Infinity'::DOUBLE) OVER (PARTITION BY feature ORDER BY high) AS low
    FROM cuts
), base_shares AS (
    SELECT bins.*, n_base,
           (len([v FOR v IN base_values IF v > low AND v <= high]) + 0.5)
               / (n_base + n_bins / 2) AS base_share
    FROM bins JOIN base USING (feature)
), live AS (
    SELECT request_day, feature, count(v) AS n_live, list(round(v, 3)) AS live_values
    FROM (
        SELECT strftime(received_at, '%Y%m%d')::INT AS request_day,
               COLUMNS(* EXCLUDE (request_id, status, bad_fields, received_at))::DOUBLE
        FROM request_validation
        JOIN (SELECT DISTINCT request_id, received_at FROM score_requests) USING (request_id)
        WHERE status = 'valid'
    ) UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (request_day))))
    GROUP BY request_day, feature
)
SELECT request_day, feature, coalesce(n_base, 0) AS n_base, n_live,
       sum((live_share - base_share) * ln(live_share / base_share)) FILTER (n_live > 0) AS psi
FROM (
    SELECT *, (len([v FOR v IN live_values IF v > low AND v <= high]) + 0.5)
                  / (n_live + n_bins / 2) AS live_share
    FROM live LEFT JOIN base_shares USING (feature)
)
GROUP BY ALL
