-- uses warehouse
groups AS (
    SELECT NOC, count(*) AS n FROM entries_filled
    GROUP BY ID, Name, Sex, Age, Team, NOC, Year, Season, City, Sport, Event, Medal
)
SELECT NOC, CAST(sum(n) AS BIGINT) AS lines, CAST(sum(n - 1) AS BIGINT) AS removed FROM groups GROUP BY NOC
