-- uses warehouse
results AS (
    SELECT f.id_athlete, c.NOC, d.Year, CAST(sum(f.is_medalist) AS BIGINT) AS total_medals,
           CAST(sum(f.score_pondere) AS BIGINT) AS weighted_score
    FROM fact_athlete f
    LEFT JOIN dim_country c ON f.id_country = c.id_country
    LEFT JOIN dim_date d ON f.id_date = d.id_date
    GROUP BY f.id_athlete, c.NOC, d.Year
),
country_years AS (
    SELECT c.NOC, d.Year, avg(f.per_pop_urbaine / 100.0) AS urban, avg(f.per_Crois_PIB) AS growth,
           avg(f.per_Pop15_64) AS working_age, avg(f.Population_Totale) AS people
    FROM fact_world f
    LEFT JOIN dim_country c ON f.id_country = c.id_country
    LEFT JOIN dim_date d ON f.id_date = d.id_date
    GROUP BY c.NOC, d.Year
)
SELECT r.id_athlete, r.NOC, r.Year, r.total_medals, r.weighted_score,
       r.total_medals / NULLIF(w.urban, 0) AS medals_per_urban_share,
       r.total_medals / NULLIF(w.growth, 0) AS medals_per_gdp_growth,
       r.total_medals / NULLIF(w.working_age, 0) AS medals_per_working_age,
       r.weighted_score / NULLIF(w.people, 0) AS score_per_capita
FROM results r LEFT JOIN country_years w ON r.NOC = w.NOC AND r.Year = w.Year
