-- uses: latest_scores
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY score DESC, msno))::INT AS place,
       msno, score
FROM (SELECT DISTINCT msno, city FROM members WHERE city IS NOT NULL)
JOIN latest_scores USING (msno)
QUALIFY place <= 50
