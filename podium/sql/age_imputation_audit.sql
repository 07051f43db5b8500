-- uses warehouse
SELECT 'missing_raw' AS stage, CAST(count(*) FILTER (WHERE filled_event_year OR filled_sport OR Age IS NULL) AS BIGINT) AS lines FROM entries_filled
UNION ALL SELECT 'filled_event_year', CAST(count(*) FILTER (WHERE filled_event_year) AS BIGINT) FROM entries_filled
UNION ALL SELECT 'filled_sport', CAST(count(*) FILTER (WHERE filled_sport) AS BIGINT) FROM entries_filled
UNION ALL SELECT 'still_missing', CAST(count(*) FILTER (WHERE Age IS NULL) AS BIGINT) FROM entries_filled
