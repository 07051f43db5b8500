-- uses warehouse
per AS (
    SELECT d.Year, c.NOC, CAST(sum(f.score_pondere) AS BIGINT) AS weighted_score
    FROM fact_athlete f JOIN dim_country c ON f.id_country = c.id_country JOIN dim_date d ON f.id_date = d.id_date
    GROUP BY d.Year, c.NOC HAVING sum(f.score_pondere) > 0
),
ranked AS (
    SELECT Year, CAST(row_number() OVER (PARTITION BY Year ORDER BY weighted_score DESC, NOC) AS INTEGER) AS rank,
           NOC, weighted_score FROM per
)
SELECT * FROM ranked WHERE rank <= 5
