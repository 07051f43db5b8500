-- uses warehouse
won AS (
    SELECT Sport, Event, Season, Year, NOC, count(*) FILTER (WHERE Medal IS NOT NULL AND upper(substr(Medal, 1, 1)) || lower(substr(Medal, 2)) IN ('Gold', 'Silver', 'Bronze')) AS won
    FROM entry_clean WHERE NOC IS NOT NULL GROUP BY Sport, Event, Season, Year, NOC
)
SELECT Sport, Event, Season, Year, count(*) AS codes, CAST(sum(won) AS BIGINT) AS medals,
       count(*) FILTER (WHERE won > 0) AS medal_codes, sum(CAST(won AS DOUBLE) * won) / NULLIF(pow(sum(won), 2), 0) AS concentration
FROM won GROUP BY Sport, Event, Season, Year
