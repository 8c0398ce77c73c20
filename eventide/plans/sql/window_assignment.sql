-- Each record's epoch-aligned 15-minute window.
SELECT DISTINCT kafka_partition, kafka_offset, user_id,
       make_timestamp(epoch_us(ts) // 900000000 * 900000000) AS window_start,
       make_timestamp((epoch_us(ts) // 900000000 + 1) * 900000000) AS window_end
FROM txn_log
