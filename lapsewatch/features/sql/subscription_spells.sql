-- uses: purchases
WITH gaps AS (
    SELECT *, made - max(expiry) OVER (
        PARTITION BY msno ORDER BY transaction_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS gap
    FROM purchases
), started AS (
    SELECT *, max(made) FILTER (gap IS NULL OR gap > 30)
              OVER (PARTITION BY msno ORDER BY made) AS began
    FROM gaps
)
SELECT msno,
       (row_number() OVER in_time)::INT AS spell_no,
       min(transaction_date) AS start_date,
       max(membership_expire_date) AS end_date,
       count(*) AS n_purchases,
       sum(actual_amount_paid) AS amount_paid,
       (began - lag(max(expiry)) OVER in_time)::INT AS gap_days
FROM started
GROUP BY msno, began
WINDOW in_time AS (PARTITION BY msno ORDER BY began)
