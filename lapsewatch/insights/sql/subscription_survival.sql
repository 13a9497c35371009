-- uses: subscription_spells
WITH lengths AS (
    SELECT CASE WHEN spell_no = 1 THEN 'first' ELSE 'return' END AS spell_kind,
           (strptime(least(end_date, 20170228)::VARCHAR, '%Y%m%d')::DATE
               - strptime(start_date::VARCHAR, '%Y%m%d')::DATE)::INT AS tenure_days,
           count(*) FILTER (end_date <= 20170228) AS churned,
           count(*) FILTER (end_date > 20170228) AS censored
    FROM subscription_spells
    WHERE start_date <= 20170228
    GROUP BY ALL
), risks AS (
    SELECT *, (
        sum(churned + censored) OVER (PARTITION BY spell_kind ORDER BY tenure_days DESC)
    )::BIGINT AS at_risk
    FROM lengths
)
SELECT spell_kind, tenure_days, at_risk, churned, censored,
       product(1 - churned / at_risk)
           OVER (PARTITION BY spell_kind ORDER BY tenure_days) AS survival
FROM risks
