-- Records joined to the user version current at their time.
WITH recs AS (SELECT DISTINCT * FROM txn_log WHERE user_id IS NOT NULL),
m AS (SELECT r.kafka_partition, r.kafka_offset, r.id, r.user_id, u.profile, u.ts AS vts,
             row_number() OVER (PARTITION BY r.kafka_partition, r.kafka_offset
                                ORDER BY u.ts DESC, u.kafka_offset DESC) AS rn
      FROM recs r JOIN user_log u ON u.user_id = r.user_id AND u.ts <= r.ts)
SELECT kafka_partition, kafka_offset, id AS transaction_id, user_id, profile.email AS email,
       profile.phone_number AS phone_number, make_timestamp(epoch_us(vts)) AS version_ts
FROM m WHERE rn = 1 AND profile IS NOT NULL
