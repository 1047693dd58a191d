-- Current live milestone of every bill: greatest time, ties to greater stage then status code.
WITH live AS (
    SELECT * FROM bill_status WHERE ISDELETED = 0 AND BIZ_TIME IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY VSL_IMO_NO, VOYAGE, BL_NO
                                 ORDER BY BIZ_TIME DESC, BIZ_STAGE_NO DESC, BIZ_STATUS_CODE DESC) AS rn
    FROM live
), stages AS (
    SELECT VSL_IMO_NO, VOYAGE, BL_NO, count(DISTINCT BIZ_STAGE_NO) AS live_stages
    FROM live GROUP BY ALL
)
SELECT r.VSL_IMO_NO, r.VOYAGE, r.BL_NO, r.BIZ_STAGE_NO, r.BIZ_STAGE_CODE, r.BIZ_STAGE_NAME, r.BIZ_TIME,
       r.BIZ_STATUS_CODE, r.BIZ_STATUS, s.live_stages
FROM ranked r JOIN stages s USING (VSL_IMO_NO, VOYAGE, BL_NO)
WHERE r.rn = 1
