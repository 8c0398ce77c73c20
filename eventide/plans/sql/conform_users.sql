-- User changes (once each) with the fields of their profile and whether they conform.
SELECT DISTINCT kafka_partition, kafka_offset, ts, user_id, profile IS NULL AS is_delete,
       profile.id AS id, profile.email AS email, profile.phone_number AS phone_number,
       CASE WHEN profile IS NOT NULL AND profile.id IS NULL THEN 'missing_id' END AS reason
FROM user_log
