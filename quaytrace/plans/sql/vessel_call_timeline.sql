-- Discharge, loading and departure times of every live vessel call side by side.
WITH t AS (
    SELECT VSL_IMO_NO, VOYAGE_IN, VOYAGE_OUT,
           max(CASE WHEN BIZ_STAGE_NO = 'D3.3t' THEN BIZ_TIME END) AS dchg_start,
           max(CASE WHEN BIZ_STAGE_NO = 'D3.3c' THEN BIZ_TIME END) AS dchg_end,
           max(CASE WHEN BIZ_STAGE_NO = 'C8.4t' THEN BIZ_TIME END) AS load_start,
           max(CASE WHEN BIZ_STAGE_NO = 'C8.4c' THEN BIZ_TIME END) AS load_end,
           max(CASE WHEN BIZ_STAGE_NO = 'B6.4' THEN BIZ_TIME END) AS departed
    FROM vessel_status WHERE ISDELETED = 0 GROUP BY ALL
)
SELECT *, date_diff('microsecond', dchg_start, dchg_end) / 3600000000.0 AS dchg_hours FROM t
