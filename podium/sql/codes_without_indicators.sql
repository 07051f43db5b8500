-- uses warehouse
SELECT p.NOC, count(*) AS panel_years,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM world_clean w WHERE w.NOC = p.NOC AND w.Year = p.Year)) AS unmatched_years
FROM participation_panel p
GROUP BY p.NOC
HAVING unmatched_years > 0
