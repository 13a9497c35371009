-- uses: label_segments
SELECT coalesce(s.city, 'all') AS city,
       coalesce(s.age_band, 'all') AS age_band,
       coalesce(s.gender, 'all') AS gender,
       count(*) AS n_rows,
       sum(is_churn)::BIGINT AS churners,
       avg(is_churn) AS churn_rate
FROM label_segments s
GROUP BY CUBE (s.city, s.age_band, s.gender)
HAVING count(*) > 0
