-- uses warehouse
SELECT * FROM fact_world
