-- uses warehouse
SELECT 'dim_athlete' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_athlete
UNION ALL
SELECT 'dim_medal' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_medal
UNION ALL
SELECT 'dim_country' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_country
UNION ALL
SELECT 'dim_event' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_event
UNION ALL
SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_date
UNION ALL
SELECT 'fact_athlete' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact_athlete
UNION ALL
SELECT 'fact_world' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact_world
