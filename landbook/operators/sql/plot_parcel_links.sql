-- Links naming a parcel and a plot and neither a building nor a unit.
SELECT t_id AS link_id, ue_lc_terreno AS plot_id, baunit AS parcel_id
FROM col_uebaunit
WHERE baunit IS NOT NULL AND ue_lc_terreno IS NOT NULL
  AND ue_lc_construccion IS NULL AND ue_lc_unidadconstruccion IS NULL
