WITH checks AS (
    SELECT line_no, 'sex' AS rule FROM athlete_events WHERE Sex IS NULL OR Sex NOT IN ('M', 'F')
    UNION ALL
    SELECT line_no, 'season' FROM athlete_events WHERE Season IS NULL OR Season NOT IN ('Summer', 'Winter')
    UNION ALL
    SELECT line_no, 'medal' FROM athlete_events
    WHERE Medal IS NOT NULL AND upper(substr(Medal, 1, 1)) || lower(substr(Medal, 2)) NOT IN ('Gold', 'Silver', 'Bronze')
    UNION ALL
    SELECT line_no, 'noc' FROM athlete_events WHERE NOC IS NULL
    UNION ALL
    SELECT line_no, 'games' FROM athlete_events
    WHERE (Games = CAST(Year AS VARCHAR) || ' ' || Season) IS NOT TRUE
)
SELECT line_no, rule FROM checks
