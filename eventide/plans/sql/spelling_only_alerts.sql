-- Alerted windows with fewer than two countries once case and outer white space are gone.
WITH recs AS (SELECT DISTINCT * FROM txn_log WHERE user_id IS NOT NULL),
w AS (SELECT *, epoch_us(ts) // 900000000 AS win,
             nullif(lower(trim(country, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160))), '') AS clean
      FROM recs),
latest AS (SELECT user_id, profile FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
    FROM user_log) WHERE rn = 1),
known AS (SELECT user_id FROM latest WHERE profile IS NOT NULL)
SELECT user_id, make_timestamp(win * 900000000) AS window_start, max(clean) AS country,
       list_sort(list_distinct(list(country))) AS spellings, count(*) AS n_alerts
FROM w JOIN known USING (user_id)
GROUP BY user_id, win
HAVING count(DISTINCT country) >= 2 AND count(DISTINCT clean) < 2
