-- uses warehouse
SELECT ID, count(DISTINCT NOC) AS countries, min(Year) AS first_year, max(Year) AS last_year
FROM entry_enrich GROUP BY ID HAVING count(DISTINCT NOC) >= 2
