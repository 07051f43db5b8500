-- uses warehouse
SELECT f.id_athlete, count(*) AS entries, count(DISTINCT d.Year) AS games_years, min(d.Year) AS first_year,
       max(d.Year) AS last_year, CAST(sum(f.is_medalist) AS BIGINT) AS medals,
       count(*) FILTER (WHERE f.id_medal = (SELECT min(id_medal) FROM dim_medal WHERE type_medal = 'Gold')) AS golds,
       CAST(sum(f.score_pondere) AS BIGINT) AS score
FROM fact_athlete f LEFT JOIN dim_date d ON f.id_date = d.id_date
WHERE f.id_athlete IS NOT NULL GROUP BY f.id_athlete
