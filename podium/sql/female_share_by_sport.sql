-- uses warehouse
SELECT Sport, Year, count(*) FILTER (WHERE Sex = 'F') AS women, count(*) FILTER (WHERE Sex = 'M') AS men,
       count(*) FILTER (WHERE Sex = 'F') / count(*) AS female_share
FROM entry_enrich WHERE Sex IN ('F', 'M') GROUP BY Sport, Year
