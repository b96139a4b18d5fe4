-- Plot-only links whose plot and parcel exist, with the parcel's identity.
SELECT l.t_id AS link_id, l.ue_lc_terreno AS plot_id, l.baunit AS parcel_id,
       p.numero_predial, p.codigo_orip || '-' || p.matricula_inmobiliaria AS fmi, p.nombre
FROM col_uebaunit l
JOIN lc_predio p ON p.t_id = l.baunit
WHERE l.ue_lc_terreno IN (SELECT t_id FROM lc_terreno)
  AND l.ue_lc_construccion IS NULL AND l.ue_lc_unidadconstruccion IS NULL
