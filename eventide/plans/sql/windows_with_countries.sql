-- Window lists reduced to their non-null countries, in list order.
WITH recs AS (SELECT DISTINCT * FROM txn_log WHERE user_id IS NOT NULL),
w AS (SELECT *, epoch_us(ts) // 900000000 AS win FROM recs)
SELECT user_id, make_timestamp(win * 900000000) AS window_start,
       list(country ORDER BY ts, kafka_partition, kafka_offset) FILTER (WHERE country IS NOT NULL) AS countries
FROM w GROUP BY user_id, win HAVING count(country) > 0
