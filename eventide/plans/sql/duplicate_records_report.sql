-- Transaction ids in more than one row.
SELECT id AS transaction_id, count(*) AS n_rows,
       count(DISTINCT (kafka_partition, kafka_offset)) AS n_records,
       make_timestamp(epoch_us(min(ts))) AS first_ts, make_timestamp(epoch_us(max(ts))) AS last_ts
FROM txn_log GROUP BY id HAVING count(*) > 1
