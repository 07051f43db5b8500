-- uses warehouse
SELECT * FROM dim_athlete
