-- The changelog (records once each) from each user's last delete on.
WITH recs AS (SELECT DISTINCT * FROM user_log)
SELECT kafka_partition, kafka_offset, ts, user_id, profile IS NULL AS is_delete,
       profile.email AS email, profile.phone_number AS phone_number
FROM recs r
WHERE NOT EXISTS (SELECT 1 FROM recs d
                  WHERE d.user_id = r.user_id AND d.profile IS NULL AND d.kafka_offset > r.kafka_offset)
