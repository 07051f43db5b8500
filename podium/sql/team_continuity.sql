-- uses warehouse
people AS (SELECT DISTINCT NOC, Sport, Season, Year, ID FROM entry_clean WHERE NOC IS NOT NULL),
games AS (
    SELECT NOC, Sport, Season, Year,
           count(*) FILTER (WHERE upper(substr(Medal, 1, 1)) || lower(substr(Medal, 2)) IN ('Gold', 'Silver', 'Bronze')) AS medals
    FROM entry_clean WHERE NOC IS NOT NULL GROUP BY NOC, Sport, Season, Year
),
steps AS (
    SELECT *, lag(Year) OVER team AS previous_year, lag(medals) OVER team AS previous_medals
    FROM games WINDOW team AS (PARTITION BY NOC, Sport, Season ORDER BY Year)
)
SELECT NOC, Sport, Season, s.Year, previous_year, count(*) AS people, count(b.ID) AS "returning",
       count(b.ID) / count(*) AS returning_share, medals, previous_medals
FROM steps s JOIN people p USING (NOC, Sport, Season, Year)
LEFT JOIN people b ON b.NOC = p.NOC AND b.Sport = p.Sport AND b.Season = p.Season AND b.ID = p.ID AND b.Year = s.previous_year
WHERE previous_year IS NOT NULL
GROUP BY NOC, Sport, Season, s.Year, previous_year, medals, previous_medals
