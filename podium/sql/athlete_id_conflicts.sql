-- uses warehouse
SELECT ID, count(DISTINCT (Name, Sex)) AS variants, count(*) AS entries
FROM entry_enrich GROUP BY ID HAVING count(DISTINCT (Name, Sex)) >= 2
