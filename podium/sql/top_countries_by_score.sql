-- uses warehouse
per AS (
    SELECT c.NOC, CAST(sum(f.score_pondere) AS BIGINT) AS weighted_score, CAST(sum(f.is_medalist) AS BIGINT) AS total_medals
    FROM fact_athlete f JOIN dim_country c ON f.id_country = c.id_country GROUP BY c.NOC
)
SELECT CAST(row_number() OVER (ORDER BY weighted_score DESC, total_medals DESC, NOC) AS INTEGER) AS rank,
       NOC, weighted_score, total_medals
FROM per ORDER BY weighted_score DESC, total_medals DESC, NOC LIMIT 10
