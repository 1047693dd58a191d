-- Delivered messages per ten-second window of arrival time, aligned to the epoch.
SELECT to_timestamp(floor(epoch_us(ingest_ts) / 10000000) * 10) AS window_start,
       to_timestamp(floor(epoch_us(ingest_ts) / 10000000) * 10 + 10) AS window_end,
       count(*) AS msg_count
FROM port_messages WHERE msgType = 'message_data'
GROUP BY 1, 2
