-- uses warehouse
SELECT p.NOC, p.Year, p.region, p.nbr_partic_femmes, p.nbr_partic_hommes,
       w.per_Pop15_64, w.per_Crois_PIB, w.per_Taux_ActivFemmes, w.per_pop_femmes,
       w.per_pop_urbaine, w.PIB, w.Population_Totale
FROM panel_counts p
LEFT JOIN noc_iso_map x ON p.NOC = x.noc
LEFT JOIN world_clean w ON coalesce(x.iso3code, p.NOC) = w.NOC AND p.Year = w.Year
