-- Records of flagged windows under the user key, before any user lookup.
WITH recs AS (SELECT DISTINCT * FROM txn_log WHERE user_id IS NOT NULL),
w AS (SELECT *, epoch_us(ts) // 900000000 AS win FROM recs),
flagged AS (SELECT user_id, win FROM w GROUP BY user_id, win HAVING count(DISTINCT country) >= 2)
SELECT kafka_partition, kafka_offset, user_id, id AS transaction_id, country,
       make_timestamp(win * 900000000) AS window_start
FROM w JOIN flagged USING (user_id, win)
