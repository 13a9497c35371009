-- uses: dated_logs
WITH aged AS (
    SELECT msno, DATE '2017-02-28' - logged AS age,
           CASE WHEN isfinite(total_secs) THEN total_secs END AS secs
    FROM dated_logs
    WHERE log_date <= 20170228
), spaced AS (
    SELECT *, least(lead(age, 1, 90) OVER (PARTITION BY msno ORDER BY age), 90) - age - 1 AS idle
    FROM aged
)
SELECT msno,
       (count(DISTINCT age) FILTER (age < 7))::INT AS active_days_7,
       (count(DISTINCT age) FILTER (age < 30))::INT AS active_days_30,
       (count(DISTINCT age) FILTER (age < 90))::INT AS active_days_90,
       coalesce(sum(secs) FILTER (age < 7), 0) AS secs_7,
       coalesce(sum(secs) FILTER (age < 30), 0) AS secs_30,
       coalesce(sum(secs) FILTER (age < 90), 0) AS secs_90,
       min(age)::INT AS days_since_last,
       greatest(least(min(age), 90), max(idle))::INT AS longest_idle_90
FROM (SELECT DISTINCT msno FROM train_labels)
LEFT JOIN spaced USING (msno)
GROUP BY msno
