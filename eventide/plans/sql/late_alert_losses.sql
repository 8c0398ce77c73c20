-- Batch alerts missing from the alerts of a stream that drops late records.
WITH recs AS (SELECT DISTINCT * FROM txn_log),
st AS (SELECT *, epoch_us(ts) // 900000000 AS win,
              (epoch_us(ts) // 900000000 + 1) * 900000000
                <= epoch_us(max(ts) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
                   - CAST(85500000000 AS BIGINT) AS late
       FROM recs),
latest AS (SELECT user_id, profile FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
    FROM user_log) WHERE rn = 1),
known AS (SELECT user_id FROM latest WHERE profile IS NOT NULL),
fb AS (SELECT user_id, win FROM st WHERE user_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT country) >= 2),
fs AS (SELECT user_id, win FROM st WHERE user_id IS NOT NULL AND NOT late GROUP BY ALL
       HAVING count(DISTINCT country) >= 2),
batch AS (SELECT st.* FROM st JOIN fb USING (user_id, win) JOIN known USING (user_id)),
stream AS (SELECT st.* FROM st JOIN fs USING (user_id, win) JOIN known USING (user_id) WHERE NOT late)
SELECT kafka_partition, kafka_offset, user_id, id AS transaction_id,
       make_timestamp(win * 900000000) AS window_start, late
FROM batch WHERE (kafka_partition, kafka_offset) NOT IN (SELECT (kafka_partition, kafka_offset) FROM stream)
