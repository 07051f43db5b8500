-- uses warehouse
people AS (SELECT DISTINCT region, Year, ID FROM entry_enrich WHERE region IS NOT NULL),
firsts AS (SELECT region, ID, min(Year) AS Year FROM people GROUP BY region, ID),
new AS (SELECT region, Year, count(*) AS newcomers FROM firsts GROUP BY region, Year),
yearly AS (SELECT region, Year, count(*) AS athletes FROM people GROUP BY region, Year)
SELECT region, Year, athletes,
       CAST(sum(coalesce(newcomers, 0)) OVER (PARTITION BY region ORDER BY Year) AS BIGINT) AS athletes_to_date,
       coalesce(newcomers, 0) AS newcomers
FROM yearly LEFT JOIN new USING (region, Year)
