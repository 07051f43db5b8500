WITH counts AS (
    SELECT count(*) AS row_count, count(ID) AS ID, count(Name) AS Name, count(Sex) AS Sex, count(Age) AS Age,
           count(Height) AS Height, count(Weight) AS Weight, count(Team) AS Team, count(NOC) AS NOC,
           count(Games) AS Games, count(Year) AS "Year", count(Season) AS Season, count(City) AS City,
           count(Sport) AS Sport, count(Event) AS Event, count(Medal) AS Medal, count(line_no) AS line_no
    FROM athlete_events
),
long AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE non_null
)
SELECT column_name,
       CASE column_name WHEN 'ID' THEN 'bigint' WHEN 'line_no' THEN 'bigint' WHEN 'Year' THEN 'int'
            WHEN 'Age' THEN 'double' WHEN 'Height' THEN 'double' WHEN 'Weight' THEN 'double'
            ELSE 'string' END AS data_type,
       CAST(non_null AS BIGINT) AS non_null, CAST(row_count AS BIGINT) AS row_count
FROM long
