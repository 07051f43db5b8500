-- uses warehouse
SELECT * FROM world_clean
WHERE NOC IN (SELECT NOC FROM participation_panel) AND Year IN (SELECT Year FROM participation_panel)
