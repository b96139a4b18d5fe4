-- Distinct buildings named by links of any parcel.
SELECT DISTINCT ue_lc_construccion AS building_id
FROM col_uebaunit
WHERE ue_lc_construccion IS NOT NULL AND baunit IS NOT NULL
