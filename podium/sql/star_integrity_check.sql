-- uses warehouse
pk AS (
    SELECT 'dim_athlete' AS t, 'id_athlete' AS c, id_athlete AS k FROM dim_athlete
    UNION ALL SELECT 'dim_medal', 'id_medal', id_medal FROM dim_medal
    UNION ALL SELECT 'dim_country', 'id_country', id_country FROM dim_country
    UNION ALL SELECT 'dim_event', 'id_event', id_event FROM dim_event
    UNION ALL SELECT 'dim_date', 'id_date', id_date FROM dim_date
),
pk_counts AS (SELECT t, c, k, count(*) AS n FROM pk GROUP BY t, c, k),
fk AS (
    SELECT 'fact_athlete' AS t, 'id_athlete' AS c, id_athlete AS k, 'dim_athlete' AS d FROM fact_athlete
    UNION ALL SELECT 'fact_athlete', 'id_country', id_country, 'dim_country' FROM fact_athlete
    UNION ALL SELECT 'fact_athlete', 'id_event', id_event, 'dim_event' FROM fact_athlete
    UNION ALL SELECT 'fact_athlete', 'id_date', id_date, 'dim_date' FROM fact_athlete
    UNION ALL SELECT 'fact_athlete', 'id_medal', id_medal, 'dim_medal' FROM fact_athlete
    UNION ALL SELECT 'fact_world', 'id_country', id_country, 'dim_country' FROM fact_world
    UNION ALL SELECT 'fact_world', 'id_date', id_date, 'dim_date' FROM fact_world
),
dim_keys AS (SELECT DISTINCT t AS d, k FROM pk WHERE k IS NOT NULL)
SELECT t AS table_name, c AS column_name, 'null_key' AS problem,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS violations FROM pk_counts GROUP BY t, c
UNION ALL
SELECT t, c, 'duplicate_key', CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) FROM pk_counts GROUP BY t, c
UNION ALL
SELECT t, c, 'null_fk', CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) FROM fk GROUP BY t, c
UNION ALL
SELECT fk.t, fk.c, 'orphan_fk',
       CAST(count(*) FILTER (WHERE fk.k IS NOT NULL AND dk.k IS NULL) AS BIGINT)
FROM fk LEFT JOIN dim_keys dk ON dk.d = fk.d AND dk.k = fk.k GROUP BY fk.t, fk.c
