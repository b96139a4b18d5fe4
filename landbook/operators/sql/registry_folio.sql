-- Registry folio of each parcel; null when a part is null.
SELECT t_id AS parcel_id, codigo_orip || '-' || matricula_inmobiliaria AS fmi FROM lc_predio
