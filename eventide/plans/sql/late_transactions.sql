-- Records whose window ended 1,425 minutes or more before the partition's stream time.
WITH recs AS (SELECT DISTINCT * FROM txn_log),
st AS (SELECT *, max(ts) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time,
              (epoch_us(ts) // 900000000 + 1) * 900000000 AS end_us
       FROM recs)
SELECT kafka_partition, kafka_offset, id AS transaction_id, user_id,
       make_timestamp(epoch_us(ts)) AS ts, make_timestamp(end_us) AS window_end,
       make_timestamp(epoch_us(stream_time)) AS stream_time
FROM st WHERE end_us <= epoch_us(stream_time) - CAST(85500000000 AS BIGINT)
