-- uses warehouse
SELECT * FROM dim_event
