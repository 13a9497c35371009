-- uses: purchases
SELECT msno,
       membership_expire_date AS expire_date,
       (NOT EXISTS (
           SELECT 1 FROM purchases later
           WHERE later.msno = due.msno
             AND later.expiry > due.expiry
             AND later.made <= due.expiry + 30
       ))::INT AS is_churn
FROM (SELECT DISTINCT msno, membership_expire_date, expiry FROM purchases) due
WHERE membership_expire_date <= 20170228
