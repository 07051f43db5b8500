-- uses warehouse
results AS (
    SELECT id_country, id_date, sum(is_medalist) AS medals, sum(score_pondere) AS score
    FROM fact_athlete WHERE id_country IS NOT NULL AND id_date IS NOT NULL GROUP BY id_country, id_date
),
grain AS (
    SELECT w.id_country, CAST(coalesce(r.medals, 0) AS DOUBLE) AS medals, CAST(coalesce(r.score, 0) AS DOUBLE) AS score,
           CAST(w.nbr_partic_femmes + w.nbr_partic_hommes AS DOUBLE) AS participants,
           w.per_Pop15_64, w.per_Crois_PIB, w.per_Taux_ActivFemmes, w.per_pop_femmes, w.per_pop_urbaine, w.PIB, w.Population_Totale
    FROM fact_world w LEFT JOIN results r ON w.id_country = r.id_country AND w.id_date = r.id_date
),
pairs AS (
    SELECT c.NOC AS NOC, 'medals' AS measure, 'per_Pop15_64' AS indicator, g.medals AS y, g.per_Pop15_64 AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'medals' AS measure, 'per_Crois_PIB' AS indicator, g.medals AS y, g.per_Crois_PIB AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'medals' AS measure, 'per_Taux_ActivFemmes' AS indicator, g.medals AS y, g.per_Taux_ActivFemmes AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'medals' AS measure, 'per_pop_femmes' AS indicator, g.medals AS y, g.per_pop_femmes AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'medals' AS measure, 'per_pop_urbaine' AS indicator, g.medals AS y, g.per_pop_urbaine AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'medals' AS measure, 'PIB' AS indicator, g.medals AS y, g.PIB AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'medals' AS measure, 'Population_Totale' AS indicator, g.medals AS y, g.Population_Totale AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'score' AS measure, 'per_Pop15_64' AS indicator, g.score AS y, g.per_Pop15_64 AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'score' AS measure, 'per_Crois_PIB' AS indicator, g.score AS y, g.per_Crois_PIB AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'score' AS measure, 'per_Taux_ActivFemmes' AS indicator, g.score AS y, g.per_Taux_ActivFemmes AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'score' AS measure, 'per_pop_femmes' AS indicator, g.score AS y, g.per_pop_femmes AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'score' AS measure, 'per_pop_urbaine' AS indicator, g.score AS y, g.per_pop_urbaine AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'score' AS measure, 'PIB' AS indicator, g.score AS y, g.PIB AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'score' AS measure, 'Population_Totale' AS indicator, g.score AS y, g.Population_Totale AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'participants' AS measure, 'per_Pop15_64' AS indicator, g.participants AS y, g.per_Pop15_64 AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'participants' AS measure, 'per_Crois_PIB' AS indicator, g.participants AS y, g.per_Crois_PIB AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'participants' AS measure, 'per_Taux_ActivFemmes' AS indicator, g.participants AS y, g.per_Taux_ActivFemmes AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'participants' AS measure, 'per_pop_femmes' AS indicator, g.participants AS y, g.per_pop_femmes AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'participants' AS measure, 'per_pop_urbaine' AS indicator, g.participants AS y, g.per_pop_urbaine AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'participants' AS measure, 'PIB' AS indicator, g.participants AS y, g.PIB AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
    UNION ALL
    SELECT c.NOC AS NOC, 'participants' AS measure, 'Population_Totale' AS indicator, g.participants AS y, g.Population_Totale AS x FROM grain g LEFT JOIN dim_country c ON g.id_country = c.id_country
)
SELECT NOC, measure, indicator, count(x) AS n,
       CASE WHEN count(x) >= 2 AND var_pop(x) FILTER (WHERE x IS NOT NULL) > 0 AND var_pop(y) FILTER (WHERE x IS NOT NULL) > 0
            THEN corr(y, x) END AS r
FROM pairs GROUP BY NOC, measure, indicator
