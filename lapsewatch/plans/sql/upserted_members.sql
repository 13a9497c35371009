-- uses: newest_rows
WITH changes AS (
    SELECT msno, f[2]::INT AS city, f[3]::INT AS bd, f[4] AS gender
    FROM newest_rows
    WHERE source_table = 'members' AND msno IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY msno ORDER BY file_path DESC, line_no DESC)
)
SELECT *,
       if(msno IN (SELECT msno FROM members), 'updated', 'inserted') AS merge_action
FROM changes
UNION ALL
SELECT *, 'kept' FROM members ANTI JOIN changes USING (msno)
