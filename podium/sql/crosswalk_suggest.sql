-- uses warehouse
lacking AS (
    SELECT DISTINCT NOC, region, nullif(regexp_replace(lower(strip_accents(regexp_replace(region, '[,(].*$', '', 's'))), '[^\p{L}\p{Nd}]', '', 'g'), '') AS plain FROM participation_panel
    WHERE NOC NOT IN (SELECT NOC FROM world_clean WHERE NOC IS NOT NULL)
),
source AS (SELECT DISTINCT NOC AS iso3code, nullif(regexp_replace(lower(strip_accents(regexp_replace(region, '[,(].*$', '', 's'))), '[^\p{L}\p{Nd}]', '', 'g'), '') AS plain FROM world_clean)
SELECT l.NOC, l.region, s.iso3code,
       EXISTS (SELECT 1 FROM noc_iso_map m WHERE m.noc = l.NOC AND m.iso3code = s.iso3code) AS in_crosswalk
FROM lacking l LEFT JOIN source s ON l.plain = s.plain
