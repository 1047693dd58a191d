-- How each sender's import and export manifests fare.
WITH env AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY bizId = 'MT9999', msgId ORDER BY ingest_ts, parseData) AS rn
        FROM (SELECT * FROM port_messages UNION ALL BY NAME SELECT * FROM manifest_amendments)
        WHERE msgType = 'message_data' AND bizId IN ('MT1101', 'MT2101', 'MT9999')) WHERE rn = 1
), read AS (
    SELECT msgId, bizId, ingest_ts,
           CASE WHEN json_valid(parseData) AND ltrim(parseData) LIKE '{%' AND rtrim(parseData) LIKE '%}' THEN parseData END AS p FROM env
), ok AS (
    SELECT *, json_extract_string(p, '$.Head.MessageID') AS mid, json_extract_string(p, '$.Head.SendTime') AS st FROM read WHERE p IS NOT NULL
), cons AS (
    SELECT *, unnest(CASE WHEN bizId = 'MT9999' THEN json_extract(p, '$.Response.Consignment[*]')
                     ELSE json_extract(p, '$.Declaration.Consignment[*]') END) AS c
    FROM ok
), items AS (
    SELECT msgId, bizId, ingest_ts, mid, c, p,
           CASE WHEN regexp_full_match(st, '[0-9]{17}') AND substr(st, 9, 2) < '24' AND substr(st, 11, 2) < '60' AND substr(st, 13, 2) < '60'
                THEN try_strptime(substr(st, 1, 14) || '.' || substr(st, 15, 3), '%Y%m%d%H%M%S.%g') END AS sent,
           upper(trim(regexp_replace(coalesce(nullif(json_extract_string(c, '$.AssociatedTransportDocument.ID'), ''),
                                              json_extract_string(c, '$.TransportContractDocument.ID')), '[\t\n\r]', '', 'g'))) AS bill
    FROM cons
), tries AS (
    SELECT DISTINCT bizId AS message_type, coalesce(nullif(json_extract_string(p, '$.ExtraInfo.sender'), ''), 'N/A') AS sender, bill, msgId, ingest_ts, mid, sent
    FROM items WHERE bizId <> 'MT9999' AND bill <> '' AND json_extract_string(p, '$.Head.FunctionCode') IS DISTINCT FROM '3'
), yes AS (
    SELECT json_extract_string(p, '$.Head.MessageType') AS message_type, mid, bill, sent, json_extract_string(c, '$.ResponseType.Text') AS txt
    FROM items WHERE bizId = 'MT9999' AND mid <> '' AND json_extract_string(c, '$.ResponseType.Code') = '01'
), met AS (
    SELECT t.*, row_number() OVER (PARTITION BY t.message_type, t.sender, t.bill ORDER BY t.ingest_ts, t.msgId) AS turn,
           (SELECT count(*) FROM yes y WHERE y.message_type = t.message_type AND y.mid = t.mid AND y.bill = t.bill
            AND (y.txt NOT LIKE '%删除%' OR (y.txt IS NULL AND y.message_type = 'MT1101'))) > 0 AS accepted,
           (SELECT min(y.sent) FROM yes y WHERE y.message_type = t.message_type AND y.mid = t.mid AND y.bill = t.bill
            AND (y.txt NOT LIKE '%删除%' OR (y.txt IS NULL AND y.message_type = 'MT1101'))) AS accepted_at
    FROM tries t
), per_bill AS (
    SELECT message_type, sender, bill, count(*) AS tries, bool_or(accepted) AS accepted, bool_or(accepted AND turn = 1) AS accepted_first,
           (epoch_us(min(accepted_at)) - epoch_us(min(sent) FILTER (turn = 1))) / 3.6e9 AS hours
    FROM met GROUP BY ALL
)
SELECT message_type, sender, count(*) AS bills, sum(tries)::BIGINT AS tries, count(*) FILTER (accepted) AS accepted,
       count(*) FILTER (accepted_first) AS accepted_first, avg(hours) FILTER (accepted) AS mean_hours
FROM per_bill GROUP BY ALL
