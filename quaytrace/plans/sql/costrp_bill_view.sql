-- Gate-in events per master bill named under each container of gate-in reports (COSTRP), not merged.
WITH env AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY msgId ORDER BY ingest_ts, parseData) AS rn
        FROM port_messages WHERE msgType = 'message_data' AND bizId = 'COSTRP') WHERE rn = 1
), ok AS (
    SELECT msgId,
           CASE WHEN json_type(parseData) = 'ARRAY' THEN json_extract(parseData, '$[*]')
                ELSE [parseData::JSON] END AS docs
    FROM env
    WHERE json_valid(parseData) AND json_type(parseData) IN ('ARRAY', 'OBJECT')
      AND ((ltrim(parseData) LIKE '[%' AND rtrim(parseData) LIKE '%]')
        OR (ltrim(parseData) LIKE '{%' AND rtrim(parseData) LIKE '%}'))
), d AS (
    SELECT msgId, unnest(docs) AS doc FROM ok
), h AS (
    SELECT msgId, unnest(hs) AS h FROM (SELECT msgId, json_extract(doc, '$.HeadRecord[*]') AS hs FROM d)
), c AS (
    SELECT msgId, h, unnest(cs) AS c FROM (SELECT msgId, h, json_extract(h, '$.ContainerInformation[*]') AS cs FROM h)
), b AS (
    SELECT msgId, h, c, unnest(bs) AS b FROM (SELECT msgId, h, c, json_extract(c, '$.BlNo[*]') AS bs FROM c)
), ev AS (
    SELECT coalesce(nullif(replace(upper(trim(regexp_replace(json_extract_string(h, '$.VslVoyFields.VesselImoNo'), '[\t\n\r]', '', 'g'))), 'UN', ''), ''), 'N/A') AS VSL_IMO_NO,
           coalesce(nullif(upper(trim(regexp_replace(json_extract_string(h, '$.VslVoyFields.VesselName'), '[\t\n\r]', '', 'g'))), ''), 'N/A') AS VSL_NAME,
           coalesce(nullif(upper(trim(regexp_replace(json_extract_string(h, '$.VslVoyFields.Voyage'), '[\t\n\r]', '', 'g'))), ''), 'N/A') AS VOYAGE,
           coalesce(nullif(upper(trim(regexp_replace(json_extract_string(b, '$.Master_BL_No'), '[\t\n\r]', '', 'g'))), ''), 'N/A') AS MASTER_BL_NO,
           coalesce(nullif(upper(trim(regexp_replace(json_extract_string(c, '$.ContainerNo'), '[\t\n\r]', '', 'g'))), ''), 'N/A') AS CTNR_NO,
           json_extract_string(h, '$.VslVoyFields.ImportExportMark') AS I_E_MARK,
           json_extract_string(h, '$.FileFunction') AS ff,
           json_extract_string(c, '$.InPortInfo.TimeOfPort_In') AS t
    FROM b
), by_imo AS (
    SELECT regexp_extract(key, 'DIM_SHIP:IMO_NO=(.*)$', 1) AS k,
           max(CASE WHEN hashkey = 'IMO_NO' AND res <> '' THEN res END) AS imo,
           max(CASE WHEN hashkey = 'VSL_NAME_EN' AND res <> '' THEN res END) AS name
    FROM dim_entries WHERE key LIKE '%DIM_SHIP:IMO_NO=%' GROUP BY 1
), by_name AS (
    SELECT regexp_extract(key, 'DIM_SHIP:VSL_NAME_EN=(.*)$', 1) AS k,
           max(CASE WHEN hashkey = 'IMO_NO' AND res <> '' THEN res END) AS imo,
           max(CASE WHEN hashkey = 'VSL_NAME_EN' AND res <> '' THEN res END) AS name
    FROM dim_entries WHERE key LIKE '%DIM_SHIP:VSL_NAME_EN=%' GROUP BY 1
), stage AS (
    SELECT max(CASE WHEN hashkey = 'SUB_STAGE_NAME' AND res <> '' THEN res END) AS name
    FROM dim_entries
    WHERE key LIKE '%DIM_BIZ_STAGE:%' AND regexp_extract(key, 'SUB_STAGE_NO=([^&]*)&', 1) = 'C6.1'
      AND upper(regexp_extract(key, '&SUB_STAGE_CODE=(.*)$', 1)) = 'E_PORTIN_COSTRP'
), status AS (
    SELECT max(CASE WHEN hashkey = 'TYPE_NAME' AND res <> '' THEN res END) AS name
    FROM dim_entries WHERE key LIKE '%DIM_COMMON_MINI:COMMON_CODE=port_in_status&TYPE_CODE=1'
)
SELECT e.VSL_IMO_NO, e.VSL_NAME, e.VOYAGE, coalesce(i.imo, n.imo, 'N/A') AS ACCURATE_IMONO,
       coalesce(i.name, n.name, 'N/A') AS ACCURATE_VSLNAME, 'N/A' AS BL_NO, e.MASTER_BL_NO, e.CTNR_NO, e.I_E_MARK,
       'C6.1' AS BIZ_STAGE_NO, 'E_portIn_costrp' AS BIZ_STAGE_CODE, coalesce((SELECT name FROM stage), 'N/A') AS BIZ_STAGE_NAME,
       CASE WHEN regexp_full_match(e.t, '[0-9]{12}') AND substr(e.t, 9, 2) < '24' AND substr(e.t, 11, 2) < '60'
            THEN try_strptime(e.t, '%Y%m%d%H%M') END AS BIZ_TIME,
       '1' AS BIZ_STATUS_CODE, coalesce((SELECT name FROM status), 'N/A') AS BIZ_STATUS, 'N/A' AS BIZ_STATUS_DESC,
       CASE WHEN e.ff = '6' THEN 1 ELSE 0 END AS ISDELETED, 1 AS BIZ_STATUS_IFFECTIVE
FROM ev e LEFT JOIN by_imo i ON i.k = e.VSL_IMO_NO LEFT JOIN by_name n ON n.k = e.VSL_NAME
