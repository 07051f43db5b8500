-- uses warehouse
SELECT * FROM participation_panel
