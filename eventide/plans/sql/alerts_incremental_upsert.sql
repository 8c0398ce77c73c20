-- The alerts table after all increments equals the batch alerts.
WITH recs AS (SELECT DISTINCT * FROM txn_log WHERE user_id IS NOT NULL),
w AS (SELECT *, epoch_us(ts) // 900000000 AS win FROM recs),
flagged AS (SELECT user_id, win FROM w GROUP BY user_id, win HAVING count(DISTINCT country) >= 2),
latest AS (SELECT user_id, profile FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
    FROM user_log) WHERE rn = 1),
known AS (SELECT user_id FROM latest WHERE profile IS NOT NULL)
SELECT w.kafka_partition, w.kafka_offset, w.user_id, w.id AS transaction_id,
       make_timestamp(w.win * 900000000) AS window_start, CAST(12 AS BIGINT) AS code,
       'Two transactions from different counties in short time succession' AS message
FROM w JOIN flagged USING (user_id, win) JOIN known USING (user_id)
