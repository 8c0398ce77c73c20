-- Users as they stood at 2026-03-15 00:00:00 UTC.
SELECT user_id, profile.email AS email, profile.phone_number AS phone_number FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, kafka_offset DESC) AS rn
  FROM user_log WHERE epoch_us(ts) <= epoch_us(TIMESTAMP '2026-03-15 00:00:00')) WHERE rn = 1 AND profile IS NOT NULL
