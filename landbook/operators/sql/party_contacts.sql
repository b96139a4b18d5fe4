-- Phone and e-mail of parties having at least one of them.
SELECT t_id AS party_id, telefono1, correo_electronico
FROM lc_interesado
WHERE telefono1 IS NOT NULL OR correo_electronico IS NOT NULL
