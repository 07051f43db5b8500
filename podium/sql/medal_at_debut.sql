-- uses warehouse
years AS (
    SELECT Sport, ID, Year, bool_or(Medal IS NOT NULL AND upper(substr(Medal, 1, 1)) || lower(substr(Medal, 2)) IN ('Gold', 'Silver', 'Bronze')) AS won FROM entry_clean GROUP BY Sport, ID, Year
),
firsts AS (SELECT Sport, ID, min(Year) FILTER (WHERE won) AS medal_year FROM years GROUP BY Sport, ID),
careers AS (
    SELECT Sport, ID, CASE WHEN any_value(medal_year) IS NOT NULL THEN count(*) FILTER (WHERE Year < medal_year) END AS before
    FROM years JOIN firsts USING (Sport, ID) GROUP BY Sport, ID
),
members AS (SELECT DISTINCT Sport, Sex, ID FROM entry_clean)
SELECT Sport, Sex, count(*) AS athletes, count(*) FILTER (WHERE before = 0) AS debut_medalists,
       count(*) FILTER (WHERE before = 0) / count(*) AS debut_share, count(before) AS medalists, avg(before) AS games_before_medal
FROM members JOIN careers USING (Sport, ID) GROUP BY Sport, Sex
