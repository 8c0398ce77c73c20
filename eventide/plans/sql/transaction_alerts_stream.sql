-- Final alerts of a stream that drops records late under per-partition stream time.
WITH recs AS (SELECT DISTINCT * FROM txn_log),
st AS (SELECT *, epoch_us(ts) // 900000000 AS win,
              (epoch_us(ts) // 900000000 + 1) * 900000000
                <= epoch_us(max(ts) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
                   - CAST(85500000000 AS BIGINT) AS late
       FROM recs),
kept AS (SELECT * FROM st WHERE NOT late AND user_id IS NOT NULL),
flagged AS (SELECT user_id, win FROM kept GROUP BY ALL HAVING count(DISTINCT country) >= 2),
latest AS (SELECT user_id, profile FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
    FROM user_log) WHERE rn = 1),
known AS (SELECT user_id FROM latest WHERE profile IS NOT NULL)
SELECT kafka_partition, kafka_offset, user_id, id AS transaction_id,
       make_timestamp(win * 900000000) AS window_start, CAST(12 AS BIGINT) AS code,
       'Two transactions from different counties in short time succession' AS message
FROM kept JOIN flagged USING (user_id, win) JOIN known USING (user_id)
