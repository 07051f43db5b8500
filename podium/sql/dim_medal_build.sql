-- uses warehouse
SELECT * FROM dim_medal
