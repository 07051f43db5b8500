-- uses warehouse
SELECT Year, Season, count(*) AS entries, count(DISTINCT ID) AS athletes, count(DISTINCT NOC) AS countries,
       count(DISTINCT Sport) AS sports,
       count(DISTINCT (Event, Sport)) FILTER (WHERE Event IS NOT NULL AND Sport IS NOT NULL) AS events,
       count(*) FILTER (WHERE upper(substr(Medal, 1, 1)) || lower(substr(Medal, 2)) IN ('Gold', 'Silver', 'Bronze')) AS medal_entries
FROM entry_enrich GROUP BY Year, Season
