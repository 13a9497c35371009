SELECT l.n IS NOT NULL AS in_labels,
       m.n IS NOT NULL AS in_members,
       t.n IS NOT NULL AS in_transactions,
       u.n IS NOT NULL AS in_logs,
       count(*) AS n_users,
       coalesce(sum(t.n), 0)::BIGINT AS transaction_rows,
       coalesce(sum(u.n), 0)::BIGINT AS log_rows
FROM (SELECT msno, count(*) AS n FROM train_labels GROUP BY msno) l
FULL JOIN (SELECT msno, count(*) AS n FROM members GROUP BY msno) m USING (msno)
FULL JOIN (SELECT msno, count(*) AS n FROM user_transactions GROUP BY msno) t USING (msno)
FULL JOIN (SELECT msno, count(*) AS n FROM user_logs GROUP BY msno) u USING (msno)
WHERE msno IS NOT NULL
GROUP BY ALL
