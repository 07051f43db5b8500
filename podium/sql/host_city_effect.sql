-- uses warehouse
there AS (
    SELECT City, Year, Season, NOC,
           count(*) FILTER (WHERE upper(substr(Medal, 1, 1)) || lower(substr(Medal, 2)) IN ('Gold', 'Silver', 'Bronze')) AS medals
    FROM entry_clean WHERE NOC IS NOT NULL GROUP BY City, Year, Season, NOC
),
yearly AS (
    SELECT Year, Season, NOC, sum(medals) AS medals FROM there GROUP BY Year, Season, NOC
),
usual AS (
    SELECT t.City, t.Year, t.Season, t.NOC, count(o.Year) AS other_games, avg(o.medals) AS usual_medals
    FROM there t LEFT JOIN yearly o ON t.NOC = o.NOC AND t.Season = o.Season AND t.Year <> o.Year
    GROUP BY t.City, t.Year, t.Season, t.NOC
)
SELECT City, Year, Season, NOC, medals, other_games, usual_medals, medals - usual_medals AS difference,
       EXISTS (SELECT 1 FROM games_hosts h WHERE h.City = there.City AND h.Year = there.Year
                                             AND h.Season = there.Season AND h.NOC = there.NOC) AS is_host
FROM there JOIN usual USING (City, Year, Season, NOC)
