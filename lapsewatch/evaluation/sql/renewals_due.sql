-- uses: purchases
SELECT msno, expire_date, amount_paid, score, score * amount_paid AS amount_at_risk
FROM (
    SELECT msno,
           membership_expire_date AS expire_date,
           CASE WHEN isfinite(actual_amount_paid) THEN actual_amount_paid END AS amount_paid
    FROM purchases
    WHERE transaction_date <= 20170131
    QUALIFY 1 = row_number()
        OVER (PARTITION BY msno ORDER BY expire_date DESC, amount_paid DESC NULLS LAST)
)
LEFT JOIN (
    SELECT msno, score
    FROM score_log
    WHERE score BETWEEN 0 AND 1 AND scored_at < TIMESTAMP '2017-02-01'
    QUALIFY 1 = row_number() OVER (PARTITION BY msno ORDER BY scored_at DESC, score_id DESC)
) USING (msno)
WHERE expire_date BETWEEN 20170201 AND 20170302
