-- uses warehouse
a AS (
    SELECT c.NOC AS NOC, d.Year AS Year, f.* FROM fact_athlete f
    LEFT JOIN dim_country c ON f.id_country = c.id_country LEFT JOIN dim_date d ON f.id_date = d.id_date
),
w AS (
    SELECT c.NOC AS NOC, d.Year AS Year, f.* FROM fact_world f
    LEFT JOIN dim_country c ON f.id_country = c.id_country LEFT JOIN dim_date d ON f.id_date = d.id_date
)
SELECT 'total' AS level, NULL AS NOC, NULL AS Year, total_medals, weighted_score,
       total_medals / NULLIF(u, 0) AS medals_per_urban_share,
       athletes / NULLIF(p, 0) AS athletes_per_working_age,
       total_medals / NULLIF(g, 0) AS medals_per_gdp_growth,
       total_medals / NULLIF(p, 0) AS medals_per_working_age,
       fem / NULLIF(p, 0) AS female_participation,
       men / NULLIF(p, 0) AS male_participation,
       weighted_score / NULLIF(t, 0) AS score_per_capita
FROM (SELECT CAST(sum(is_medalist) AS BIGINT) AS total_medals, CAST(sum(score_pondere) AS BIGINT) AS weighted_score,
             count(DISTINCT id_athlete) AS athletes FROM a) x
LEFT JOIN (SELECT avg(per_pop_urbaine / 100.0) AS u, avg(per_Pop15_64) AS p, avg(per_Crois_PIB) AS g, avg(Population_Totale) AS t,
                  sum(nbr_partic_femmes) AS fem, sum(nbr_partic_hommes) AS men FROM w) y ON TRUE
UNION ALL
SELECT 'country' AS level, x.NOC AS NOC, NULL AS Year, total_medals, weighted_score,
       total_medals / NULLIF(u, 0) AS medals_per_urban_share,
       athletes / NULLIF(p, 0) AS athletes_per_working_age,
       total_medals / NULLIF(g, 0) AS medals_per_gdp_growth,
       total_medals / NULLIF(p, 0) AS medals_per_working_age,
       fem / NULLIF(p, 0) AS female_participation,
       men / NULLIF(p, 0) AS male_participation,
       weighted_score / NULLIF(t, 0) AS score_per_capita
FROM (SELECT NOC, CAST(sum(is_medalist) AS BIGINT) AS total_medals, CAST(sum(score_pondere) AS BIGINT) AS weighted_score,
             count(DISTINCT id_athlete) AS athletes FROM a GROUP BY NOC) x
LEFT JOIN (SELECT NOC, avg(per_pop_urbaine / 100.0) AS u, avg(per_Pop15_64) AS p, avg(per_Crois_PIB) AS g, avg(Population_Totale) AS t,
                  sum(nbr_partic_femmes) AS fem, sum(nbr_partic_hommes) AS men FROM w WHERE NOC IS NOT NULL GROUP BY NOC) y ON x.NOC IS NOT DISTINCT FROM y.NOC
UNION ALL
SELECT 'year' AS level, NULL AS NOC, x.Year AS Year, total_medals, weighted_score,
       total_medals / NULLIF(u, 0) AS medals_per_urban_share,
       athletes / NULLIF(p, 0) AS athletes_per_working_age,
       total_medals / NULLIF(g, 0) AS medals_per_gdp_growth,
       total_medals / NULLIF(p, 0) AS medals_per_working_age,
       fem / NULLIF(p, 0) AS female_participation,
       men / NULLIF(p, 0) AS male_participation,
       weighted_score / NULLIF(t, 0) AS score_per_capita
FROM (SELECT Year, CAST(sum(is_medalist) AS BIGINT) AS total_medals, CAST(sum(score_pondere) AS BIGINT) AS weighted_score,
             count(DISTINCT id_athlete) AS athletes FROM a GROUP BY Year) x
LEFT JOIN (SELECT Year, avg(per_pop_urbaine / 100.0) AS u, avg(per_Pop15_64) AS p, avg(per_Crois_PIB) AS g, avg(Population_Totale) AS t,
                  sum(nbr_partic_femmes) AS fem, sum(nbr_partic_hommes) AS men FROM w WHERE Year IS NOT NULL GROUP BY Year) y ON x.Year IS NOT DISTINCT FROM y.Year
UNION ALL
SELECT 'country_year' AS level, x.NOC AS NOC, x.Year AS Year, total_medals, weighted_score,
       total_medals / NULLIF(u, 0) AS medals_per_urban_share,
       athletes / NULLIF(p, 0) AS athletes_per_working_age,
       total_medals / NULLIF(g, 0) AS medals_per_gdp_growth,
       total_medals / NULLIF(p, 0) AS medals_per_working_age,
       fem / NULLIF(p, 0) AS female_participation,
       men / NULLIF(p, 0) AS male_participation,
       weighted_score / NULLIF(t, 0) AS score_per_capita
FROM (SELECT NOC, Year, CAST(sum(is_medalist) AS BIGINT) AS total_medals, CAST(sum(score_pondere) AS BIGINT) AS weighted_score,
             count(DISTINCT id_athlete) AS athletes FROM a GROUP BY NOC, Year) x
LEFT JOIN (SELECT NOC, Year, avg(per_pop_urbaine / 100.0) AS u, avg(per_Pop15_64) AS p, avg(per_Crois_PIB) AS g, avg(Population_Totale) AS t,
                  sum(nbr_partic_femmes) AS fem, sum(nbr_partic_hommes) AS men FROM w WHERE NOC IS NOT NULL AND Year IS NOT NULL GROUP BY NOC, Year) y ON x.NOC IS NOT DISTINCT FROM y.NOC AND x.Year IS NOT DISTINCT FROM y.Year
