-- Text coordinates of each survey point: x y, then z when present.
SELECT DISTINCT t_id AS point_id,
       printf('%.15g', geometria.x) || ' ' || printf('%.15g', geometria.y)
       || CASE WHEN geometria.z IS NULL THEN '' ELSE ' ' || printf('%.15g', geometria.z) END
       AS coordinates
FROM lc_puntolevantamiento
WHERE geometria IS NOT NULL
