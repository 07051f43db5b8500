-- uses warehouse
SELECT * FROM records
