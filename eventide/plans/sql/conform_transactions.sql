-- Records fitted to the Transaction record, with the first missing required field.
SELECT DISTINCT kafka_partition, kafka_offset, make_timestamp(epoch_us(ts)) AS ts, id,
       coalesce(amount, 0.0) AS amount, outgoing, type, country, user_id,
       amount IS NULL AS amount_defaulted,
       CASE WHEN outgoing IS NULL THEN 'missing_outgoing' WHEN type IS NULL THEN 'missing_type' END AS reason
FROM txn_log
