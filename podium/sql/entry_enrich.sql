-- uses warehouse
SELECT * FROM entry_enrich
