-- All milestones of a shipment's bills and containers, numbered by time.
WITH links AS (
    SELECT VSL_IMO_NO, VOYAGE, CASE WHEN coalesce(MASTER_BL_NO, 'N/A') = 'N/A' THEN BL_NO ELSE MASTER_BL_NO END AS shipment_no, BL_NO, CTNR_NO
    FROM cargo_relation WHERE ISDELETED = 0
), items AS (
    SELECT VSL_IMO_NO, VOYAGE, shipment_no, 'bill' AS item_type, shipment_no AS item FROM links
    UNION SELECT VSL_IMO_NO, VOYAGE, shipment_no, 'bill', BL_NO FROM links
    UNION SELECT VSL_IMO_NO, VOYAGE, shipment_no, 'container', CTNR_NO FROM links
), events AS (
    SELECT 'bill' AS item_type, BL_NO AS item, * EXCLUDE (BL_NO, MASTER_BL_NO) FROM bill_status
    UNION ALL SELECT 'container', CTNR_NO, * EXCLUDE (CTNR_NO) FROM container_status
), line AS (
    SELECT i.*, e.BIZ_STAGE_NO, e.BIZ_STAGE_NAME, e.BIZ_TIME, e.BIZ_STATUS_CODE, e.BIZ_STATUS
    FROM items i JOIN events e USING (VSL_IMO_NO, VOYAGE, item_type, item)
    WHERE i.item <> 'N/A' AND e.ISDELETED = 0 AND e.BIZ_TIME IS NOT NULL
)
SELECT *, row_number() OVER w AS event_no, (epoch_us(BIZ_TIME) - epoch_us(lag(BIZ_TIME) OVER w)) / 3.6e9 AS hours_since_previous
FROM line
WINDOW w AS (PARTITION BY VSL_IMO_NO, VOYAGE, shipment_no ORDER BY BIZ_TIME, item_type, item, BIZ_STAGE_NO, BIZ_STATUS_CODE)
