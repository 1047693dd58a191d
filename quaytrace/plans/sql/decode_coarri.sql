-- One row per container and listed bill of load/discharge reports; a container without bills gives one row.
WITH env AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY msgId ORDER BY ingest_ts, parseData) AS rn
        FROM port_messages WHERE msgType = 'message_data' AND bizId = 'COARRI') WHERE rn = 1
), ok AS (
    SELECT msgId,
           CASE WHEN json_type(parseData) = 'ARRAY' THEN json_extract(parseData, '$[*]')
                ELSE [parseData::JSON] END AS docs
    FROM env
    WHERE json_valid(parseData) AND json_type(parseData) IN ('ARRAY', 'OBJECT')
      AND ((ltrim(parseData) LIKE '[%' AND rtrim(parseData) LIKE '%]')
        OR (ltrim(parseData) LIKE '{%' AND rtrim(parseData) LIKE '%}'))
), d AS (
    SELECT msgId, unnest(docs) AS doc, generate_subscripts(docs, 1) - 1 AS doc_pos FROM ok
), d2 AS (
    SELECT *, json_extract(doc, '$.ContainerInformation[*]') AS cs FROM d
), c AS (
    SELECT msgId, doc, doc_pos, unnest(cs) AS c, generate_subscripts(cs, 1) - 1 AS ctnr_pos FROM d2
), c2 AS (
    SELECT *, json_extract(c, '$.BillOfLadingInformation[*]') AS bs FROM c
), b AS (
    SELECT *,
           unnest(CASE WHEN len(bs) > 0 THEN bs ELSE [NULL::JSON] END) AS bl,
           unnest(CASE WHEN len(bs) > 0 THEN range(len(bs)) ELSE [-1] END) AS bl_pos
    FROM c2
)
SELECT msgId, doc_pos::INTEGER AS doc_pos, ctnr_pos::INTEGER AS ctnr_pos, bl_pos::INTEGER AS bl_pos,
       json_extract_string(doc, '$.HeadRecord.FileDesp') AS file_desp,
       json_extract_string(doc, '$.VesselVoyageInformation.VslName') AS vessel_name,
       json_extract_string(doc, '$.VesselVoyageInformation.Voyage') AS voyage,
       json_extract_string(doc, '$.VesselVoyageInformation.IEFlag') AS ie_flag,
       json_extract_string(c, '$.CtnrNo') AS ctnr_no,
       json_extract_string(bl, '$.BlNo') AS bl_no,
       CASE WHEN regexp_full_match(json_extract_string(c, '$.ActualLoadDchgTime'), '[0-9]{12}')
                 AND substr(json_extract_string(c, '$.ActualLoadDchgTime'), 9, 2) < '24'
                 AND substr(json_extract_string(c, '$.ActualLoadDchgTime'), 11, 2) < '60'
            THEN try_strptime(json_extract_string(c, '$.ActualLoadDchgTime'), '%Y%m%d%H%M') END AS op_time
FROM b
