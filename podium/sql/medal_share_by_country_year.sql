-- uses warehouse
rows_ AS (
    SELECT d.Year, c.NOC, f.is_medalist FROM fact_athlete f
    LEFT JOIN dim_date d ON f.id_date = d.id_date LEFT JOIN dim_country c ON f.id_country = c.id_country
),
per_year AS (SELECT Year, sum(is_medalist) AS all_medals FROM rows_ GROUP BY Year),
per AS (SELECT Year, NOC, sum(is_medalist) AS medals FROM rows_ WHERE NOC IS NOT NULL GROUP BY Year, NOC HAVING sum(is_medalist) > 0)
SELECT per.Year, per.NOC, CAST(per.medals AS BIGINT) AS medals, per.medals / NULLIF(py.all_medals, 0) AS share
FROM per LEFT JOIN per_year py ON per.Year IS NOT DISTINCT FROM py.Year
