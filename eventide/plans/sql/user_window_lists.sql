-- Ordered (transaction_id, country) lists per user and window.
WITH recs AS (SELECT DISTINCT * FROM txn_log WHERE user_id IS NOT NULL),
w AS (SELECT *, epoch_us(ts) // 900000000 AS win FROM recs)
SELECT user_id, make_timestamp(win * 900000000) AS window_start,
       make_timestamp((win + 1) * 900000000) AS window_end,
       list({'transaction_id': id, 'country': country} ORDER BY ts, kafka_partition, kafka_offset) AS items
FROM w GROUP BY user_id, win
