-- Latest record per user by offset; a null profile deletes.
SELECT user_id, profile.email AS email, profile.phone_number AS phone_number FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
  FROM user_log) WHERE rn = 1 AND profile IS NOT NULL
