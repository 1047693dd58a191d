-- Current bill and container milestone of every live bill-container link.
WITH b AS (
    SELECT VSL_IMO_NO, VOYAGE, BL_NO, BIZ_STAGE_NO AS bill_stage_no, BIZ_TIME AS bill_time FROM (
        SELECT *, row_number() OVER (PARTITION BY VSL_IMO_NO, VOYAGE, BL_NO
                                     ORDER BY BIZ_TIME DESC, BIZ_STAGE_NO DESC, BIZ_STATUS_CODE DESC) AS rn
        FROM bill_status WHERE ISDELETED = 0 AND BIZ_TIME IS NOT NULL) WHERE rn = 1
), c AS (
    SELECT VSL_IMO_NO, VOYAGE, CTNR_NO, BIZ_STAGE_NO AS ctnr_stage_no, BIZ_TIME AS ctnr_time FROM (
        SELECT *, row_number() OVER (PARTITION BY VSL_IMO_NO, VOYAGE, CTNR_NO
                                     ORDER BY BIZ_TIME DESC, BIZ_STAGE_NO DESC, BIZ_STATUS_CODE DESC) AS rn
        FROM container_status WHERE ISDELETED = 0 AND BIZ_TIME IS NOT NULL) WHERE rn = 1
)
SELECT r.VSL_IMO_NO, r.VOYAGE, r.BL_NO, r.CTNR_NO, b.bill_stage_no, b.bill_time, c.ctnr_stage_no, c.ctnr_time
FROM cargo_relation r
LEFT JOIN b ON b.VSL_IMO_NO = r.VSL_IMO_NO AND b.VOYAGE = r.VOYAGE AND b.BL_NO = r.BL_NO
LEFT JOIN c ON c.VSL_IMO_NO = r.VSL_IMO_NO AND c.VOYAGE = r.VOYAGE AND c.CTNR_NO = r.CTNR_NO
WHERE r.ISDELETED = 0 AND r.CTNR_NO <> 'N/A'
