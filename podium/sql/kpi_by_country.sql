-- uses warehouse
kpi_a AS (
    SELECT c.NOC AS NOC,
           CAST(sum(f.is_medalist) AS BIGINT) AS total_medals,
           CAST(sum(f.score_pondere) AS BIGINT) AS weighted_score,
           count(DISTINCT f.id_athlete) AS athletes
    FROM fact_athlete f
    LEFT JOIN dim_country c ON f.id_country = c.id_country
    GROUP BY c.NOC
),
kpi_w AS (
    SELECT c.NOC AS NOC,
           avg(f.per_pop_urbaine / 100.0) AS u, avg(f.per_Pop15_64) AS p, avg(f.per_Crois_PIB) AS g,
           avg(f.Population_Totale) AS t, sum(f.nbr_partic_femmes) AS fem, sum(f.nbr_partic_hommes) AS men
    FROM fact_world f
    LEFT JOIN dim_country c ON f.id_country = c.id_country
    WHERE c.NOC IS NOT NULL
    GROUP BY c.NOC
)
SELECT kpi_a.NOC, total_medals, weighted_score,
       total_medals / NULLIF(u, 0) AS medals_per_urban_share,
       athletes / NULLIF(p, 0) AS athletes_per_working_age,
       total_medals / NULLIF(g, 0) AS medals_per_gdp_growth,
       total_medals / NULLIF(p, 0) AS medals_per_working_age,
       fem / NULLIF(p, 0) AS female_participation,
       men / NULLIF(p, 0) AS male_participation,
       weighted_score / NULLIF(t, 0) AS score_per_capita
FROM kpi_a LEFT JOIN kpi_w ON kpi_a.NOC IS NOT DISTINCT FROM kpi_w.NOC
