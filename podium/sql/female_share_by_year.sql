-- uses warehouse
SELECT Year, CAST(sum(nbr_partic_femmes) AS BIGINT) AS women, CAST(sum(nbr_partic_hommes) AS BIGINT) AS men,
       sum(nbr_partic_femmes) / NULLIF(sum(nbr_partic_femmes) + sum(nbr_partic_hommes), 0) AS female_share
FROM participation_panel GROUP BY Year
