-- Parcels held by each party, directly and through its groups.
WITH held AS (
    SELECT interesado_lc_interesado AS party_id, unidad AS parcel_id, TRUE AS direct FROM lc_derecho
    UNION
    SELECT m.interesado_lc_interesado, d.unidad, FALSE
    FROM lc_derecho d JOIN col_miembros m ON m.agrupacion = d.interesado_lc_agrupacioninteresados
),
valued AS (
    SELECT h.*, p.avaluo_catastral, p.t_id IN (SELECT unidad FROM lc_restriccion WHERE unidad IS NOT NULL) AS restricted
    FROM held h JOIN lc_predio p ON p.t_id = h.parcel_id
),
once AS (SELECT DISTINCT party_id, parcel_id, avaluo_catastral, restricted FROM valued)
SELECT i.t_id AS party_id,
       (SELECT count(*) FROM valued v WHERE v.party_id = i.t_id AND v.direct) AS direct_parcels,
       (SELECT count(*) FROM valued v WHERE v.party_id = i.t_id AND NOT v.direct) AS group_parcels,
       (SELECT count(*) FROM once o WHERE o.party_id = i.t_id) AS parcels,
       CAST(coalesce((SELECT sum(avaluo_catastral) FROM once o WHERE o.party_id = i.t_id), 0) AS DECIMAL(26, 1)) AS appraisal,
       (SELECT count(*) FROM once o WHERE o.party_id = i.t_id AND o.restricted) AS restricted_parcels
FROM lc_interesado i
