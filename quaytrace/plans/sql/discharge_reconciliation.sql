-- Import containers manifested against those discharged, for every vessel call.
WITH found AS (
    SELECT VSL_IMO_NO, VOYAGE, CTNR_NO, BL_NO, NULL::TIMESTAMP AS happened FROM cargo_relation
    WHERE I_E_MARK = 'I' AND ISDELETED = 0 AND CTNR_NO <> 'N/A'
    UNION ALL
    SELECT VSL_IMO_NO, VOYAGE, CTNR_NO, NULL, BIZ_TIME FROM container_status
    WHERE BIZ_STAGE_NO = 'D3.3' AND ISDELETED = 0 AND BIZ_TIME IS NOT NULL
), both_sides AS (
    SELECT VSL_IMO_NO, VOYAGE, CTNR_NO, count(DISTINCT BL_NO) AS bills, max(happened) AS discharged_at FROM found GROUP BY ALL
)
SELECT *, CASE WHEN bills = 0 THEN 'over' WHEN discharged_at IS NOT NULL THEN 'landed'
               WHEN EXISTS (SELECT 1 FROM vessel_status v WHERE v.VSL_IMO_NO = b.VSL_IMO_NO AND v.VOYAGE_IN = b.VOYAGE
                            AND v.BIZ_STAGE_NO = 'D3.3c' AND v.ISDELETED = 0 AND v.BIZ_TIME IS NOT NULL) THEN 'short'
               ELSE 'pending' END AS outcome
FROM both_sides b
