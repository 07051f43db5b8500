-- uses warehouse
first_named AS (
    SELECT * FROM world_clean
    QUALIFY row_number() OVER (PARTITION BY NOC, Year ORDER BY region NULLS LAST) = 1
),
long_values AS (
    UNPIVOT (SELECT * EXCLUDE (region) FROM first_named)
    ON COLUMNS(* EXCLUDE (NOC, Year)) INTO NAME indicator VALUE x
),
names AS (
    SELECT unnest(['per_Pop15_64', 'per_Crois_PIB', 'per_Taux_ActivFemmes', 'per_pop_femmes', 'per_pop_urbaine',
                   'PIB', 'Population_Totale']) AS indicator
),
games AS (
    SELECT NOC, Season, Year,
           count(*) FILTER (WHERE upper(substr(Medal, 1, 1)) || lower(substr(Medal, 2)) IN ('Gold', 'Silver', 'Bronze')) AS medals
    FROM entry_clean WHERE NOC IS NOT NULL GROUP BY NOC, Season, Year
),
changes AS (
    SELECT NOC, Season, Year, lag(Year) OVER w AS previous_year, medals - lag(medals) OVER w AS medals_change
    FROM games WINDOW w AS (PARTITION BY NOC, Season ORDER BY Year)
),
followed AS (
    SELECT *, lead(medals_change) OVER (PARTITION BY NOC, Season ORDER BY Year) AS next_medals_change FROM changes
)
SELECT f.NOC, f.Season, f.Year, n.indicator, f.previous_year, now.x - before.x AS indicator_change,
       f.medals_change, f.next_medals_change
FROM followed f CROSS JOIN names n
LEFT JOIN long_values now ON now.NOC = f.NOC AND now.Year = f.Year AND now.indicator = n.indicator
LEFT JOIN long_values before ON before.NOC = f.NOC AND before.Year = f.previous_year AND before.indicator = n.indicator
WHERE f.previous_year IS NOT NULL
