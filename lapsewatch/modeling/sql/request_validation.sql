-- uses: feature_names
-- DuckDB's JSON reader also takes NaN, Infinity and trailing commas, which are ruled out here. It
-- reads numbers with a point or an exponent as doubles, so those are exact to 15 digits only.
WITH requests AS (
    SELECT DISTINCT request_id, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND NOT regexp_matches(
               regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]'
           ) ELSE false END AS is_object
    FROM score_requests
), last_members AS (
    SELECT request_id, member.key AS feature, member.type AS kind, member.value ->> '$' AS text
    FROM (SELECT * FROM requests WHERE is_object), json_each(body) member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY request_id, member.key)
), numbers AS (
    SELECT request_id, is_object, feature,
           coalesce(kind <> 'NULL', false) OR feature IN ('is_male', 'is_female') AS needed,
           CASE WHEN kind = 'BOOLEAN' THEN (text = 'true')::INT::VARCHAR
                WHEN regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                    THEN text END AS number
    FROM (SELECT * FROM requests, feature_names)
    LEFT JOIN last_members USING (request_id, feature)
), verdicts AS (
    SELECT request_id, is_object, map(list(feature), list(number)) AS given,
           string_agg(feature, ',' ORDER BY feature) FILTER (is_object AND needed AND (
               CASE WHEN feature IN ('total_amount_paid', 'total_secs_played')
                    THEN isfinite(number::DOUBLE)
                    ELSE try_cast(number AS BIGINT)::DOUBLE = number::DOUBLE END
           ) IS NOT true) AS bad_fields
    FROM numbers
    GROUP BY request_id, is_object
)
SELECT request_id, status, bad_fields,
       v['transaction_count']::BIGINT AS transaction_count,
       v['total_plan_days']::BIGINT AS total_plan_days,
       v['total_amount_paid']::DOUBLE AS total_amount_paid,
       v['total_songs_completed']::BIGINT AS total_songs_completed,
       v['total_songs_985_completed']::BIGINT AS total_songs_985_completed,
       v['total_unique_songs']::BIGINT AS total_unique_songs,
       v['total_secs_played']::DOUBLE AS total_secs_played,
       v['listening_day_count']::BIGINT AS listening_day_count,
       v['age_cleaned']::BIGINT AS age_cleaned,
       v['is_male']::BIGINT AS is_male,
       v['is_female']::BIGINT AS is_female
FROM (
    SELECT *,
           CASE WHEN NOT is_object THEN 'malformed'
                WHEN bad_fields IS NOT NULL THEN 'invalid'
                ELSE 'valid' END AS status,
           CASE WHEN status = 'valid' THEN given END AS v
    FROM verdicts
)
