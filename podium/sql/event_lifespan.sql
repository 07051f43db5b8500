-- uses warehouse
per AS (
    SELECT f.id_event, min(d.Year) AS first_year, max(d.Year) AS last_year, count(DISTINCT d.Year) AS games_years,
           count(*) AS entries
    FROM fact_athlete f LEFT JOIN dim_date d ON f.id_date = d.id_date WHERE f.id_event IS NOT NULL GROUP BY f.id_event
)
SELECT per.id_event, e.Event, e.Season, e.Sport, first_year, last_year, games_years, entries
FROM per LEFT JOIN dim_event e ON per.id_event = e.id_event
