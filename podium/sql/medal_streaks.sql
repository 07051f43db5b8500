-- uses warehouse
games AS (
    SELECT Season, Year, row_number() OVER (PARTITION BY Season ORDER BY Year) AS no
    FROM (SELECT DISTINCT Season, Year FROM entry_clean)
),
wins AS (
    SELECT DISTINCT NOC, Season, Year FROM entry_clean
    WHERE NOC IS NOT NULL AND upper(substr(Medal, 1, 1)) || lower(substr(Medal, 2)) IN ('Gold', 'Silver', 'Bronze')
),
numbered AS (
    SELECT NOC, Season, Year, no - row_number() OVER (PARTITION BY NOC, Season ORDER BY Year) AS run
    FROM wins JOIN games USING (Season, Year)
),
runs AS (
    SELECT NOC, Season, count(*) AS games, min(Year) AS first_year, max(Year) AS last_year
    FROM numbered GROUP BY NOC, Season, run
)
SELECT NOC, Season, games, first_year, last_year FROM runs
QUALIFY row_number() OVER (PARTITION BY NOC ORDER BY games DESC, first_year, Season) = 1
