-- uses warehouse
SELECT 'Population_15_64_ans_pct' AS indicator, Year, count(*) AS panel_rows, count(Population_15_64_ans_pct) AS with_value FROM panel GROUP BY Year
UNION ALL
SELECT 'Croissance_PIB_pct' AS indicator, Year, count(*) AS panel_rows, count(Croissance_PIB_pct) AS with_value FROM panel GROUP BY Year
UNION ALL
SELECT 'Taux_Activite_Femmes_pct' AS indicator, Year, count(*) AS panel_rows, count(Taux_Activite_Femmes_pct) AS with_value FROM panel GROUP BY Year
UNION ALL
SELECT 'Population_Femmes_pct' AS indicator, Year, count(*) AS panel_rows, count(Population_Femmes_pct) AS with_value FROM panel GROUP BY Year
UNION ALL
SELECT 'Population_Urbaine_pct' AS indicator, Year, count(*) AS panel_rows, count(Population_Urbaine_pct) AS with_value FROM panel GROUP BY Year
UNION ALL
SELECT 'GDP_USD' AS indicator, Year, count(*) AS panel_rows, count(GDP_USD) AS with_value FROM panel GROUP BY Year
UNION ALL
SELECT 'Population_Totale' AS indicator, Year, count(*) AS panel_rows, count(Population_Totale) AS with_value FROM panel GROUP BY Year
