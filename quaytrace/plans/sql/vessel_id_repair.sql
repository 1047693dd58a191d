-- What becomes of stored rows without a vessel id.
WITH every AS (
    SELECT 'bill_status' AS table_name, VSL_IMO_NO, VSL_NAME, VOYAGE, BL_NO, 'N/A' AS CTNR_NO, BIZ_STAGE_NO, BIZ_STATUS_CODE, BIZ_TIME AS happened FROM bill_status
    UNION ALL SELECT 'container_status', VSL_IMO_NO, VSL_NAME, VOYAGE, 'N/A', CTNR_NO, BIZ_STAGE_NO, BIZ_STATUS_CODE, BIZ_TIME FROM container_status
    UNION ALL SELECT 'cargo_relation', VSL_IMO_NO, VSL_NAME, VOYAGE, BL_NO, CTNR_NO, 'N/A', 'N/A', RSP_CREATE_TIME FROM cargo_relation
), orphan AS (
    SELECT *, upper(trim(regexp_replace(VSL_NAME, '[\t\n\r]', '', 'g'))) AS name FROM every WHERE VSL_IMO_NO = 'N/A'
), found AS (
    SELECT o.*, CASE WHEN name NOT IN ('', 'N/A') THEN
               (SELECT VSL_IMO_NO FROM cargo_relation r WHERE r.ISDELETED = 0 AND r.VSL_IMO_NO <> 'N/A' AND r.VOYAGE = o.VOYAGE
                AND upper(trim(regexp_replace(r.VSL_NAME, '[\t\n\r]', '', 'g'))) = o.name
                ORDER BY LASTUPDATEDDT DESC NULLS LAST, VSL_IMO_NO DESC LIMIT 1) END AS by_relation,
           CASE WHEN name NOT IN ('', 'N/A') THEN
               (SELECT max(res) FROM dim_entries d WHERE hashkey = 'IMO_NO' AND res <> '' AND key LIKE '%DIM_SHIP:VSL_NAME_EN=%'
                AND regexp_extract(key, 'DIM_SHIP:VSL_NAME_EN=(.*)$', 1) = o.name) END AS by_name
    FROM orphan o
)
SELECT f.table_name, f.VOYAGE, f.BL_NO, f.CTNR_NO, f.BIZ_STAGE_NO, f.BIZ_STATUS_CODE, coalesce(by_relation, by_name, 'N/A') AS new_imo,
       CASE WHEN by_relation IS NOT NULL THEN 'relation' WHEN by_name IS NOT NULL THEN 'dimension' ELSE 'none' END AS found_by,
       CASE WHEN coalesce(by_relation, by_name) IS NULL THEN 'kept' WHEN e.table_name IS NULL THEN 'moved'
            WHEN f.happened IS NOT NULL AND (e.happened IS NULL OR e.happened < f.happened) THEN 'replaced' ELSE 'dropped' END AS outcome
FROM found f LEFT JOIN every e ON e.table_name = f.table_name AND e.VSL_IMO_NO = coalesce(by_relation, by_name) AND e.VSL_IMO_NO <> 'N/A'
     AND e.VOYAGE = f.VOYAGE AND e.BL_NO = f.BL_NO AND e.CTNR_NO = f.CTNR_NO AND e.BIZ_STAGE_NO = f.BIZ_STAGE_NO AND e.BIZ_STATUS_CODE = f.BIZ_STATUS_CODE
