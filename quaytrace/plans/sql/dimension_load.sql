-- Vessel dimension: one row per lookup key by IMO number or by English name.
SELECT regexp_extract(key, 'DIM_SHIP:(IMO_NO|VSL_NAME_EN)=', 1) AS lookup_by,
       regexp_extract(key, 'DIM_SHIP:(?:IMO_NO|VSL_NAME_EN)=(.*)$', 1) AS lookup_value,
       max(CASE WHEN hashkey = 'IMO_NO' AND res <> '' THEN res END) AS imo_no,
       max(CASE WHEN hashkey = 'VSL_NAME_EN' AND res <> '' THEN res END) AS vsl_name_en
FROM dim_entries
WHERE key LIKE '%DIM_SHIP:IMO_NO=%' OR key LIKE '%DIM_SHIP:VSL_NAME_EN=%'
GROUP BY 1, 2
HAVING lookup_value <> ''
