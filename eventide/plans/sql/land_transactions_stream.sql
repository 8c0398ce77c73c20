-- Accepted, conformed transactions: one row per record with outgoing and type present.
SELECT DISTINCT kafka_partition, kafka_offset, make_timestamp(epoch_us(ts)) AS ts, id,
       coalesce(amount, 0.0) AS amount, outgoing, type, country, user_id,
       amount IS NULL AS amount_defaulted
FROM txn_log WHERE outgoing IS NOT NULL AND type IS NOT NULL
