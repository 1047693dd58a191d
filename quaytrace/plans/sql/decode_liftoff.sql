-- One row per dock record of lift-off notices (first delivery of each message; bad JSON skipped).
WITH env AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY msgId ORDER BY ingest_ts, parseData) AS rn
        FROM port_messages WHERE msgType = 'message_data' AND bizId = 'ECL300') WHERE rn = 1
), ok AS (
    SELECT msgId, json_extract(parseData, '$.DataInfo.DockInfoList[*]') AS items FROM env
    WHERE json_valid(parseData) AND ltrim(parseData) LIKE '{%' AND rtrim(parseData) LIKE '%}'
), x AS (
    SELECT msgId, unnest(items) AS i, generate_subscripts(items, 1) - 1 AS item_pos FROM ok
)
SELECT msgId, item_pos::INTEGER AS item_pos,
       json_extract_string(i, '$.DockInfo.SHIP_CODE') AS ship_code,
       json_extract_string(i, '$.DockInfo.SHIP_NAME_EN') AS ship_name,
       json_extract_string(i, '$.DockInfo.VOYAGE') AS voyage,
       json_extract_string(i, '$.DockInfo.BL_NO') AS bl_no,
       json_extract_string(i, '$.DockInfo.CNTR_NO') AS ctnr_no,
       json_extract_string(i, '$.DockInfo.STATUS_CODE') AS status_code,
       CASE WHEN regexp_full_match(json_extract_string(i, '$.DockInfo.OPER_TIME'), '[0-9]{14}')
                 AND substr(json_extract_string(i, '$.DockInfo.OPER_TIME'), 9, 2) < '24'
                 AND substr(json_extract_string(i, '$.DockInfo.OPER_TIME'), 11, 2) < '60'
                 AND substr(json_extract_string(i, '$.DockInfo.OPER_TIME'), 13, 2) < '60'
            THEN try_strptime(json_extract_string(i, '$.DockInfo.OPER_TIME'), '%Y%m%d%H%M%S') END AS oper_time
FROM x
