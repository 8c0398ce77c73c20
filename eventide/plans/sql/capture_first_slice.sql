-- Records within one day of the first record time.
SELECT DISTINCT kafka_partition, kafka_offset, user_id AS key, id AS transaction_id,
       make_timestamp(epoch_us(ts)) AS ts
FROM txn_log WHERE ts < (SELECT min(ts) FROM txn_log) + INTERVAL 1 DAY
