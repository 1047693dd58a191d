-- How many items of each vessel call have passed each milestone.
WITH items AS (
    SELECT DISTINCT VSL_IMO_NO, VOYAGE, coalesce(I_E_MARK, 'N/A') AS I_E_MARK, CASE WHEN CTNR_NO = 'N/A' THEN 'bulk' ELSE 'container' END AS item_type,
           CASE WHEN CTNR_NO = 'N/A' THEN BL_NO ELSE CTNR_NO END AS item
    FROM cargo_relation WHERE ISDELETED = 0
), events AS (
    SELECT 'bulk' AS item_type, BL_NO AS item, * EXCLUDE (BL_NO, MASTER_BL_NO, I_E_MARK) FROM bill_status
    UNION ALL SELECT 'container', CTNR_NO, * EXCLUDE (CTNR_NO, I_E_MARK) FROM container_status
), done AS (
    SELECT i.*, e.BIZ_STAGE_NO, max(e.BIZ_TIME) AS happened
    FROM items i LEFT JOIN events e ON i.VSL_IMO_NO = e.VSL_IMO_NO AND i.VOYAGE = e.VOYAGE AND i.item_type = e.item_type AND i.item = e.item
         AND e.ISDELETED = 0 AND e.BIZ_STATUS_IFFECTIVE = 1 AND e.BIZ_TIME IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT VSL_IMO_NO, VOYAGE, I_E_MARK, item_type, BIZ_STAGE_NO, count(happened) AS passed, min(happened) AS first_at, max(happened) AS last_at FROM done GROUP BY ALL
)
SELECT c.* REPLACE (coalesce(BIZ_STAGE_NO, 'N/A') AS BIZ_STAGE_NO), n.items
FROM counted c JOIN (SELECT VSL_IMO_NO, VOYAGE, I_E_MARK, item_type, count(*) AS items FROM items GROUP BY ALL) n
     USING (VSL_IMO_NO, VOYAGE, I_E_MARK, item_type)
WHERE BIZ_STAGE_NO IS NOT NULL OR NOT EXISTS (
    SELECT 1 FROM counted o WHERE o.VSL_IMO_NO = c.VSL_IMO_NO AND o.VOYAGE = c.VOYAGE AND o.I_E_MARK = c.I_E_MARK
    AND o.item_type = c.item_type AND o.BIZ_STAGE_NO IS NOT NULL)
