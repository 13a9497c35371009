-- uses: purchases
SELECT score_id, run_id, s.msno, score,
       min(transaction_date) AS paid_on,
       min(made - scored_at::DATE)::INT AS days_to_payment
FROM score_log s
LEFT JOIN purchases p ON p.msno = s.msno AND made - scored_at::DATE BETWEEN 1 AND 30
WHERE s.msno IS NOT NULL AND score BETWEEN 0 AND 1
GROUP BY ALL
