-- uses warehouse
SELECT CAST(row_number() OVER (ORDER BY Country_Name ASC NULLS LAST, Year ASC NULLS LAST, ISO3Code ASC NULLS LAST) AS INTEGER) AS position, *
FROM panel
ORDER BY Country_Name ASC NULLS LAST, Year ASC NULLS LAST, ISO3Code ASC NULLS LAST
LIMIT 20
