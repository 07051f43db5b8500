WITH
pages_used AS (
    SELECT indicator_code, page, arg_max(body, fetched_at) AS body
    FROM indicator_pages
    WHERE indicator_code IN ('SP.POP.1564.TO.ZS', 'NY.GDP.MKTP.KD.ZG', 'SL.TLF.CACT.FE.ZS',
                             'SP.POP.TOTL.FE.ZS', 'SP.URB.TOTL.IN.ZS', 'NY.GDP.MKTP.CD', 'SP.POP.TOTL')
    GROUP BY indicator_code, page
),
records_raw AS (
    SELECT indicator_code AS indicator,
           unnest(from_json(json_extract(body, '$[1]'),
                  '[{"countryiso3code":"VARCHAR","country":{"value":"VARCHAR"},"date":"VARCHAR","value":"DOUBLE"}]')) AS r
    FROM pages_used
),
records AS (
    SELECT indicator, r.countryiso3code AS ISO3Code, r.country.value AS Country_Name,
           CAST(r.date AS INTEGER) AS Year, CAST(r.value AS DOUBLE) AS value
    FROM records_raw
    WHERE CAST(r.date AS INTEGER) BETWEEN 1896 AND 2022
),
panel AS (
    SELECT ISO3Code, Country_Name, Year,
           max(value) FILTER (WHERE indicator = 'SP.POP.1564.TO.ZS') AS Population_15_64_ans_pct,
           max(value) FILTER (WHERE indicator = 'NY.GDP.MKTP.KD.ZG') AS Croissance_PIB_pct,
           max(value) FILTER (WHERE indicator = 'SL.TLF.CACT.FE.ZS') AS Taux_Activite_Femmes_pct,
           max(value) FILTER (WHERE indicator = 'SP.POP.TOTL.FE.ZS') AS Population_Femmes_pct,
           max(value) FILTER (WHERE indicator = 'SP.URB.TOTL.IN.ZS') AS Population_Urbaine_pct,
           max(value) FILTER (WHERE indicator = 'NY.GDP.MKTP.CD') AS GDP_USD,
           max(value) FILTER (WHERE indicator = 'SP.POP.TOTL') AS Population_Totale
    FROM records
    GROUP BY ISO3Code, Country_Name, Year
),
world_renamed AS (
    SELECT ISO3Code AS NOC, Country_Name AS region, Year,
           Population_15_64_ans_pct AS per_Pop15_64, Croissance_PIB_pct AS per_Crois_PIB,
           Taux_Activite_Femmes_pct AS per_Taux_ActivFemmes, Population_Femmes_pct AS per_pop_femmes,
           Population_Urbaine_pct AS per_pop_urbaine, GDP_USD AS PIB, Population_Totale
    FROM panel
    WHERE ISO3Code IS NOT NULL AND ISO3Code <> ''
),
world_clean AS (
    SELECT NOC, region, Year, per_Pop15_64, per_Crois_PIB,
           coalesce(per_Taux_ActivFemmes, min(per_Taux_ActivFemmes) OVER w) AS per_Taux_ActivFemmes,
           per_pop_femmes,
           coalesce(per_pop_urbaine, median(per_pop_urbaine) OVER w) AS per_pop_urbaine,
           coalesce(PIB, avg(PIB) OVER w) AS PIB,
           coalesce(Population_Totale, median(Population_Totale) OVER w) AS Population_Totale
    FROM world_renamed
    WINDOW w AS (PARTITION BY NOC)
),
source_names AS (
    SELECT NOC, min(region) AS name FROM world_clean GROUP BY NOC
),
code_clean AS (
    SELECT DISTINCT c.NOC, coalesce(c.region, s.name) AS region
    FROM noc_regions c LEFT JOIN source_names s ON c.NOC = s.NOC
    WHERE c.NOC IS NULL OR c.NOC NOT IN ('UNK', 'ROT')
),
entries_filled_medal AS (
    SELECT ID, Name, Sex, Age, Team, NOC, Year, Season, City, Sport, Event,
           coalesce(Medal, 'Aucune') AS Medal, line_no
    FROM athlete_events
),
age_event_year AS (
    SELECT Sport, Event, Year, median(Age) AS m FROM entries_filled_medal GROUP BY Sport, Event, Year
),
entries_filled_1 AS (
    SELECT e.ID, e.Name, e.Sex, coalesce(e.Age, a.m) AS Age, e.Team, e.NOC, e.Year, e.Season, e.City,
           e.Sport, e.Event, e.Medal, e.line_no,
           (e.Age IS NULL AND a.m IS NOT NULL) AS filled_event_year
    FROM entries_filled_medal e
    LEFT JOIN age_event_year a ON e.Sport = a.Sport AND e.Event = a.Event AND e.Year = a.Year
),
age_sport AS (
    SELECT Sport, median(Age) AS m FROM entries_filled_1 GROUP BY Sport
),
entries_filled AS (
    SELECT e.ID, e.Name, e.Sex, CAST(trunc(coalesce(e.Age, a.m)) AS INTEGER) AS Age, e.Team, e.NOC,
           e.Year, e.Season, e.City, e.Sport, e.Event, e.Medal, e.line_no, e.filled_event_year,
           (e.Age IS NULL AND a.m IS NOT NULL) AS filled_sport
    FROM entries_filled_1 e
    LEFT JOIN age_sport a ON e.Sport = a.Sport
),
entry_clean AS (
    SELECT ID, Name, Sex, Age, Team, NOC, Year, Season, City, Sport, Event, Medal, min(line_no) AS line_no
    FROM entries_filled
    GROUP BY ID, Name, Sex, Age, Team, NOC, Year, Season, City, Sport, Event, Medal
    HAVING NOC IS NULL OR NOC NOT IN ('UNK', 'ROT')
),
entry_enrich AS (
    SELECT e.*, CASE WHEN e.NOC = 'SGP' THEN 'Singapore' ELSE c.region END AS region
    FROM entry_clean e LEFT JOIN code_clean c ON e.NOC = c.NOC
),
panel_counts AS (
    SELECT NOC, Year, region,
           CAST(count(*) FILTER (WHERE Sex = 'F') AS BIGINT) AS nbr_partic_femmes,
           CAST(count(*) FILTER (WHERE Sex = 'M') AS BIGINT) AS nbr_partic_hommes
    FROM entry_enrich
    WHERE NOC IS NOT NULL AND Year IS NOT NULL AND region IS NOT NULL AND Sex IN ('F', 'M')
    GROUP BY NOC, Year, region
),
participation_panel AS (
    SELECT p.NOC, p.Year, p.region, p.nbr_partic_femmes, p.nbr_partic_hommes,
           w.per_Pop15_64, w.per_Crois_PIB, w.per_Taux_ActivFemmes, w.per_pop_femmes,
           w.per_pop_urbaine, w.PIB, w.Population_Totale
    FROM panel_counts p LEFT JOIN world_clean w ON p.NOC = w.NOC AND p.Year = w.Year
),
dim_athlete AS (
    SELECT DISTINCT ID AS id_athlete, Name, Sex FROM entry_enrich
),
dim_medal AS (
    SELECT * FROM (VALUES (1::BIGINT, 'Gold', 3), (2::BIGINT, 'Silver', 2), (3::BIGINT, 'Bronze', 1),
                          (4::BIGINT, 'Aucune', 0)) AS t(id_medal, type_medal, score_pondere)
),
dim_country AS (
    SELECT CAST(row_number() OVER (ORDER BY NOC, region) AS BIGINT) AS id_country, NOC, region
    FROM (SELECT DISTINCT NOC, region FROM participation_panel)
),
code_key AS (
    SELECT NOC, min(id_country) AS id_country FROM dim_country GROUP BY NOC
),
dim_event AS (
    SELECT CAST(row_number() OVER (ORDER BY first_line, Event, Season, Sport) AS BIGINT) AS id_event,
           Event, Season, Sport
    FROM (SELECT Event, Season, Sport, min(line_no) AS first_line FROM entry_enrich GROUP BY Event, Season, Sport)
),
dim_date AS (
    SELECT CAST(row_number() OVER (ORDER BY first_line, Year) AS BIGINT) AS id_date, Year
    FROM (SELECT Year, min(line_no) AS first_line FROM entry_enrich GROUP BY Year)
),
fact_rows AS (
    SELECT e.*, upper(substr(e.Medal, 1, 1)) || lower(substr(e.Medal, 2)) AS medal_label
    FROM entry_enrich e
),
fact_athlete AS (
    SELECT a.id_athlete, c.id_country, ev.id_event, d.id_date, md.id_medal,
           CASE WHEN r.medal_label IN ('Gold', 'Silver', 'Bronze') THEN 1 ELSE 0 END AS is_medalist,
           CASE r.medal_label WHEN 'Gold' THEN 3 WHEN 'Silver' THEN 2 WHEN 'Bronze' THEN 1 ELSE 0 END AS score_pondere
    FROM fact_rows r
    LEFT JOIN dim_athlete a ON r.ID IS NOT DISTINCT FROM a.id_athlete AND r.Name IS NOT DISTINCT FROM a.Name
                           AND r.Sex IS NOT DISTINCT FROM a.Sex
    LEFT JOIN code_key c ON r.NOC IS NOT DISTINCT FROM c.NOC
    LEFT JOIN dim_event ev ON r.Event IS NOT DISTINCT FROM ev.Event AND r.Season IS NOT DISTINCT FROM ev.Season
                          AND r.Sport IS NOT DISTINCT FROM ev.Sport
    LEFT JOIN dim_date d ON r.Year IS NOT DISTINCT FROM d.Year
    LEFT JOIN dim_medal md ON r.medal_label = md.type_medal
),
fact_world AS (
    SELECT c.id_country, d.id_date, p.nbr_partic_femmes, p.nbr_partic_hommes, p.per_Pop15_64,
           p.per_Crois_PIB, p.per_Taux_ActivFemmes, p.per_pop_femmes, p.per_pop_urbaine, p.PIB,
           p.Population_Totale
    FROM participation_panel p
    LEFT JOIN code_key c ON p.NOC IS NOT DISTINCT FROM c.NOC
    LEFT JOIN dim_date d ON p.Year IS NOT DISTINCT FROM d.Year
),
