-- uses warehouse
won AS (
    SELECT Sport, Sex, CAST(floor(Year / 10) * 10 AS INTEGER) AS decade, Age FROM entry_clean
    WHERE Age IS NOT NULL AND upper(substr(Medal, 1, 1)) || lower(substr(Medal, 2)) IN ('Gold', 'Silver', 'Bronze')
),
ages AS (SELECT Sport, Sex, decade, Age, count(*) AS n FROM won GROUP BY ALL),
peaks AS (SELECT Sport, Sex, decade, Age, row_number() OVER (PARTITION BY Sport, Sex, decade ORDER BY n DESC, Age) AS place FROM ages),
means AS (SELECT Sport, Sex, decade, count(*) AS medals, avg(Age) AS mean_age FROM won GROUP BY ALL)
SELECT m.Sport, m.Sex, m.decade, medals, p.Age AS peak_age, mean_age,
       mean_age - lag(mean_age) OVER (PARTITION BY m.Sport, m.Sex ORDER BY m.decade) AS mean_age_shift
FROM means m JOIN peaks p ON m.Sport = p.Sport AND m.Sex IS NOT DISTINCT FROM p.Sex AND m.decade = p.decade AND place = 1
