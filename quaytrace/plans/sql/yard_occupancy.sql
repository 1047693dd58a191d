-- Containers standing in the port, hour by hour.
WITH stage AS (
    SELECT VSL_IMO_NO, VOYAGE, CTNR_NO, BIZ_STAGE_NO AS s, max(BIZ_TIME) AS at FROM container_status WHERE ISDELETED = 0 GROUP BY ALL
), stays AS (
    SELECT CASE a.s WHEN 'D3.3' THEN 'I' ELSE 'E' END AS direction, a.at AS entered, b.at AS gone
    FROM stage a LEFT JOIN stage b ON a.VSL_IMO_NO = b.VSL_IMO_NO AND a.VOYAGE = b.VOYAGE AND a.CTNR_NO = b.CTNR_NO
         AND b.s = CASE a.s WHEN 'D3.3' THEN 'D7.7' ELSE 'C8.4' END
    WHERE a.s IN ('D3.3', 'C6.1') AND a.at IS NOT NULL AND (b.at IS NULL OR b.at >= a.at)
), hours AS (
    SELECT direction, date_trunc('hour', entered) AS hour_start FROM stays
    UNION SELECT direction, date_trunc('hour', gone) FROM stays WHERE gone IS NOT NULL
)
SELECT h.*, count(*) FILTER (date_trunc('hour', entered) = hour_start) AS began,
       count(*) FILTER (date_trunc('hour', gone) = hour_start) AS ended,
       count(*) FILTER (entered < hour_start + INTERVAL 1 HOUR AND (gone IS NULL OR gone >= hour_start + INTERVAL 1 HOUR)) AS present,
       avg((epoch_us(gone) - epoch_us(entered)) / 3.6e9) FILTER (date_trunc('hour', gone) = hour_start) AS mean_stay_hours
FROM hours h JOIN stays USING (direction) GROUP BY ALL
