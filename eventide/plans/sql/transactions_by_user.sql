-- Records and distinct windows per non-null user.
WITH recs AS (SELECT DISTINCT * FROM txn_log WHERE user_id IS NOT NULL)
SELECT user_id, count(*) AS n_records, count(DISTINCT epoch_us(ts) // 900000000) AS n_windows
FROM recs GROUP BY user_id
