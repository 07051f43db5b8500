-- uses warehouse
SELECT 'per_Pop15_64' AS column_name, CAST((SELECT count(*) - count(per_Pop15_64) FROM world_renamed) AS BIGINT) AS nulls_before,
       CAST((SELECT count(*) - count(per_Pop15_64) FROM world_renamed) - (SELECT count(*) - count(per_Pop15_64) FROM world_clean) AS BIGINT) AS filled,
       CAST((SELECT count(*) - count(per_Pop15_64) FROM world_clean) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'per_Crois_PIB' AS column_name, CAST((SELECT count(*) - count(per_Crois_PIB) FROM world_renamed) AS BIGINT) AS nulls_before,
       CAST((SELECT count(*) - count(per_Crois_PIB) FROM world_renamed) - (SELECT count(*) - count(per_Crois_PIB) FROM world_clean) AS BIGINT) AS filled,
       CAST((SELECT count(*) - count(per_Crois_PIB) FROM world_clean) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'per_Taux_ActivFemmes' AS column_name, CAST((SELECT count(*) - count(per_Taux_ActivFemmes) FROM world_renamed) AS BIGINT) AS nulls_before,
       CAST((SELECT count(*) - count(per_Taux_ActivFemmes) FROM world_renamed) - (SELECT count(*) - count(per_Taux_ActivFemmes) FROM world_clean) AS BIGINT) AS filled,
       CAST((SELECT count(*) - count(per_Taux_ActivFemmes) FROM world_clean) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'per_pop_femmes' AS column_name, CAST((SELECT count(*) - count(per_pop_femmes) FROM world_renamed) AS BIGINT) AS nulls_before,
       CAST((SELECT count(*) - count(per_pop_femmes) FROM world_renamed) - (SELECT count(*) - count(per_pop_femmes) FROM world_clean) AS BIGINT) AS filled,
       CAST((SELECT count(*) - count(per_pop_femmes) FROM world_clean) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'per_pop_urbaine' AS column_name, CAST((SELECT count(*) - count(per_pop_urbaine) FROM world_renamed) AS BIGINT) AS nulls_before,
       CAST((SELECT count(*) - count(per_pop_urbaine) FROM world_renamed) - (SELECT count(*) - count(per_pop_urbaine) FROM world_clean) AS BIGINT) AS filled,
       CAST((SELECT count(*) - count(per_pop_urbaine) FROM world_clean) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'PIB' AS column_name, CAST((SELECT count(*) - count(PIB) FROM world_renamed) AS BIGINT) AS nulls_before,
       CAST((SELECT count(*) - count(PIB) FROM world_renamed) - (SELECT count(*) - count(PIB) FROM world_clean) AS BIGINT) AS filled,
       CAST((SELECT count(*) - count(PIB) FROM world_clean) AS BIGINT) AS nulls_after
UNION ALL
SELECT 'Population_Totale' AS column_name, CAST((SELECT count(*) - count(Population_Totale) FROM world_renamed) AS BIGINT) AS nulls_before,
       CAST((SELECT count(*) - count(Population_Totale) FROM world_renamed) - (SELECT count(*) - count(Population_Totale) FROM world_clean) AS BIGINT) AS filled,
       CAST((SELECT count(*) - count(Population_Totale) FROM world_clean) AS BIGINT) AS nulls_after
