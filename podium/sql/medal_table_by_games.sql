-- uses warehouse
labelled AS (
    SELECT Year, Season, NOC, upper(substr(Medal, 1, 1)) || lower(substr(Medal, 2)) AS m
    FROM entry_enrich WHERE NOC IS NOT NULL
)
SELECT Year, Season, NOC, count(*) FILTER (WHERE m = 'Gold') AS gold, count(*) FILTER (WHERE m = 'Silver') AS silver,
       count(*) FILTER (WHERE m = 'Bronze') AS bronze, count(*) FILTER (WHERE m IN ('Gold', 'Silver', 'Bronze')) AS total
FROM labelled GROUP BY Year, Season, NOC HAVING count(*) FILTER (WHERE m IN ('Gold', 'Silver', 'Bronze')) > 0
