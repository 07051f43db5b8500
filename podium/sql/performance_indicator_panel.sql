-- uses warehouse
results AS (
    SELECT id_country, id_date, sum(is_medalist) AS medals, sum(score_pondere) AS score,
           count(DISTINCT id_athlete) AS athletes
    FROM fact_athlete WHERE id_country IS NOT NULL AND id_date IS NOT NULL GROUP BY id_country, id_date
)
SELECT c.NOC, c.region, d.Year,
       CAST(coalesce(r.medals, 0) AS BIGINT) AS medals, CAST(coalesce(r.score, 0) AS BIGINT) AS score,
       CAST(coalesce(r.athletes, 0) AS BIGINT) AS athletes,
       w.nbr_partic_femmes, w.nbr_partic_hommes, w.per_Pop15_64, w.per_Crois_PIB, w.per_Taux_ActivFemmes,
       w.per_pop_femmes, w.per_pop_urbaine, w.PIB, w.Population_Totale
FROM fact_world w
LEFT JOIN results r ON w.id_country = r.id_country AND w.id_date = r.id_date
LEFT JOIN dim_country c ON w.id_country = c.id_country
LEFT JOIN dim_date d ON w.id_date = d.id_date
