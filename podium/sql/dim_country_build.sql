-- uses warehouse
SELECT * FROM dim_country
