-- One row per bill verdict and per container verdict of every receipt, values as given.
WITH env AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY msgId ORDER BY ingest_ts, parseData) AS rn
        FROM port_messages WHERE msgType = 'message_data' AND bizId = 'MT9999') WHERE rn = 1
), ok AS (
    SELECT msgId, parseData AS p,
           json_extract_string(parseData, '$.Head.SendTime') AS st
    FROM env WHERE json_valid(parseData) AND ltrim(parseData) LIKE '{%' AND rtrim(parseData) LIKE '%}'
), head AS (
    SELECT msgId, p,
           json_extract_string(p, '$.Head.MessageType') AS answered_type,
           json_extract_string(p, '$.Head.MessageID') AS message_id,
           json_extract_string(p, '$.Head.FunctionCode') AS function_code,
           CASE WHEN regexp_full_match(st, '[0-9]{17}') AND substr(st, 9, 2) < '24' AND substr(st, 11, 2) < '60'
                     AND substr(st, 13, 2) < '60'
                THEN try_strptime(substr(st, 1, 14) || '.' || substr(st, 15, 3), '%Y%m%d%H%M%S.%g') END AS send_time,
           json_extract_string(p, '$.Response.BorderTransportMeans.ID') AS vessel_id,
           json_extract_string(p, '$.Response.BorderTransportMeans.JourneyID') AS voyage,
           json_extract(p, '$.Response.Consignment[*]') AS cs,
           json_extract(p, '$.Response.TransportEquipment[*]') AS es
    FROM ok
), bills AS (
    SELECT *, unnest(cs) AS c, generate_subscripts(cs, 1) - 1 AS item_pos FROM head
), boxes AS (
    SELECT *, unnest(es) AS e, generate_subscripts(es, 1) - 1 AS item_pos FROM head
)
SELECT msgId, 'bill' AS item_kind, item_pos::INTEGER AS item_pos, answered_type, message_id, function_code, send_time,
       vessel_id, voyage, json_extract_string(c, '$.TransportContractDocument.ID') AS master,
       json_extract_string(c, '$.AssociatedTransportDocument.ID') AS house, NULL AS ctnr_no,
       json_extract_string(c, '$.ResponseType.Code') AS code, json_extract_string(c, '$.ResponseType.Text') AS text
FROM bills
UNION ALL
SELECT msgId, 'container', item_pos::INTEGER, answered_type, message_id, function_code, send_time, vessel_id, voyage,
       NULL, NULL, json_extract_string(e, '$.EquipmentIdentification.ID'),
       json_extract_string(e, '$.ResponseType.Code'), json_extract_string(e, '$.ResponseType.Text')
FROM boxes
