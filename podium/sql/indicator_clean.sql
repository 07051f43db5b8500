-- uses warehouse
SELECT * FROM world_clean
