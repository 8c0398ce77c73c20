-- Records joined to the current users table.
WITH cur AS (SELECT user_id, profile FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
  FROM user_log) WHERE rn = 1 AND profile IS NOT NULL)
SELECT DISTINCT t.kafka_partition, t.kafka_offset, t.id AS transaction_id, t.user_id,
       cur.profile.email AS email, cur.profile.phone_number AS phone_number
FROM txn_log t JOIN cur USING (user_id)
