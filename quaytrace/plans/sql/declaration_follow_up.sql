-- Customs declarations with their answers: how many, the wait for the first, and what the latest says.
WITH env AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY bizId = 'MT9999', msgId ORDER BY ingest_ts, parseData) AS rn
        FROM port_messages
        WHERE msgType = 'message_data' AND bizId IN ('MT1101', 'MT2101', 'MT3101', 'MT3102', 'MT5101', 'MT5102', 'MT9999'))
    WHERE rn = 1
), ok AS (
    SELECT msgId, bizId, ingest_ts, parseData AS p, json_extract_string(parseData, '$.Head.MessageID') AS mid FROM env
    WHERE json_valid(parseData) AND ltrim(parseData) LIKE '{%' AND rtrim(parseData) LIKE '%}'
), a AS (
    SELECT msgId, ingest_ts, mid, json_extract_string(p, '$.Head.MessageType') AS answered,
           json_extract_string(p, '$.Response.ResponseType.Code') AS code,
           json_extract_string(p, '$.Head.SendTime') AS st
    FROM ok WHERE bizId = 'MT9999' AND mid <> ''
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(st, '[0-9]{17}') AND substr(st, 9, 2) < '24' AND substr(st, 11, 2) < '60'
                        AND substr(st, 13, 2) < '60'
                   THEN try_strptime(substr(st, 1, 14) || '.' || substr(st, 15, 3), '%Y%m%d%H%M%S.%g') END AS sent
    FROM a
), codes AS (
    SELECT regexp_extract(key, '&TYPE_CODE=(.*)$', 1) AS code, max(CASE WHEN hashkey = 'TYPE_NAME' AND res <> '' THEN res END) AS name
    FROM dim_entries WHERE key LIKE '%DIM_COMMON_MINI:COMMON_CODE=mt9999_ack_type&TYPE_CODE=%' GROUP BY 1
), met AS (
    SELECT d.msgId, d.bizId, d.mid AS message_id, d.ingest_ts AS declared_at, t.msgId AS answer, t.ingest_ts AS answered_at, t.code,
           count(t.msgId) OVER (PARTITION BY d.msgId) AS answers, min(t.ingest_ts) OVER (PARTITION BY d.msgId) AS first_answer,
           row_number() OVER (PARTITION BY d.msgId ORDER BY t.sent DESC NULLS LAST, t.ingest_ts, t.msgId) AS rn
    FROM ok d LEFT JOIN timed t ON t.mid = d.mid AND t.answered = d.bizId
    WHERE d.bizId <> 'MT9999'
)
SELECT msgId, bizId, message_id, declared_at, answers,
       (epoch_us(first_answer) - epoch_us(declared_at)) / 3.6e9 AS wait_hours, met.code AS last_code,
       CASE WHEN answers > 0 THEN coalesce(c.name, 'N/A') END AS last_status
FROM met LEFT JOIN codes c ON c.code = met.code WHERE rn = 1
