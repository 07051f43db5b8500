-- uses warehouse
SELECT NOC, Year, count(DISTINCT ID) AS athletes, count(*) AS entries
FROM entry_enrich WHERE NOC IS NOT NULL GROUP BY NOC, Year
