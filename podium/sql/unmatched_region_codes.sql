-- uses warehouse
SELECT NOC, count(*) AS entries FROM entry_enrich WHERE NOC IS NOT NULL AND region IS NULL GROUP BY NOC
