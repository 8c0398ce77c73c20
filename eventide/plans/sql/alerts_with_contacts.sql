-- Alerts with the current email and phone number of the alerted user.
WITH recs AS (SELECT DISTINCT * FROM txn_log WHERE user_id IS NOT NULL),
w AS (SELECT *, epoch_us(ts) // 900000000 AS win FROM recs),
flagged AS (SELECT user_id, win FROM w GROUP BY user_id, win HAVING count(DISTINCT country) >= 2),
latest AS (SELECT user_id, profile FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
    FROM user_log) WHERE rn = 1)
SELECT w.kafka_partition, w.kafka_offset, w.user_id, w.id AS transaction_id,
       latest.profile.email AS email, latest.profile.phone_number AS phone_number
FROM w JOIN flagged USING (user_id, win) JOIN latest USING (user_id)
WHERE latest.profile IS NOT NULL
