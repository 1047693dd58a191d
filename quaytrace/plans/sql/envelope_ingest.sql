-- One row per msgId over both topics: earliest delivery, validity, copies within its topic.
WITH both_topics AS (
    SELECT *, 'message' AS topic FROM port_messages
    UNION ALL
    SELECT *, 'change' AS topic FROM db_changes
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY msgId ORDER BY ingest_ts, parseData, topic, bizId NULLS FIRST,
                                                        msgType NULLS FIRST, bizUniqueId NULLS FIRST,
                                                        destination NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY msgId, topic) AS copies
    FROM both_topics
)
SELECT msgId, topic, bizId, msgType, bizUniqueId, destination, parseData, ingest_ts,
       CAST(timezone('UTC', ingest_ts) AS DATE) AS ingest_date,
       coalesce(json_valid(parseData) AND ((ltrim(parseData) LIKE '{%' AND rtrim(parseData) LIKE '%}')
                                        OR (ltrim(parseData) LIKE '[%' AND rtrim(parseData) LIKE '%]')), false) AS valid_json,
       copies::INTEGER AS copies
FROM ranked WHERE rn = 1
