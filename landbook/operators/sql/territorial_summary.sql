-- Parcels, plots, area and appraisal by territory.
WITH parcel AS (
    SELECT t_id, lower(regexp_replace(departamento, '^\s+|\s+$', '', 'g')) AS departamento,
           lower(regexp_replace(municipio, '^\s+|\s+$', '', 'g')) AS municipio, avaluo_catastral
    FROM lc_predio
),
level AS (SELECT unnest(['municipality', 'department', 'total']) AS level),
placed AS (
    SELECT level, CASE WHEN level <> 'total' THEN departamento END AS departamento,
           CASE WHEN level = 'municipality' THEN municipio END AS municipio, p.t_id, avaluo_catastral
    FROM parcel p, level
),
covered AS (
    SELECT DISTINCT p.level, p.departamento, p.municipio, t.t_id, t.area_terreno
    FROM placed p JOIN col_uebaunit u ON u.baunit = p.t_id JOIN lc_terreno t ON t.t_id = u.ue_lc_terreno
    WHERE u.ue_lc_construccion IS NULL AND u.ue_lc_unidadconstruccion IS NULL
)
SELECT level, departamento, municipio, count(*) AS parcels,
       (SELECT count(*) FROM covered c WHERE c.level = p.level AND c.departamento IS NOT DISTINCT FROM p.departamento
           AND c.municipio IS NOT DISTINCT FROM p.municipio) AS plots,
       CAST(coalesce((SELECT sum(area_terreno) FROM covered c WHERE c.level = p.level
           AND c.departamento IS NOT DISTINCT FROM p.departamento
           AND c.municipio IS NOT DISTINCT FROM p.municipio), 0) AS DECIMAL(26, 1)) AS area,
       CAST(coalesce(sum(avaluo_catastral), 0) AS DECIMAL(26, 1)) AS appraisal
FROM placed p GROUP BY level, departamento, municipio
