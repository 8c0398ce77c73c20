-- Alerts, flagged windows and first and last flagged window per alerted user.
WITH recs AS (SELECT DISTINCT * FROM txn_log WHERE user_id IS NOT NULL),
w AS (SELECT *, epoch_us(ts) // 900000000 AS win FROM recs),
flagged AS (SELECT user_id, win FROM w GROUP BY user_id, win HAVING count(DISTINCT country) >= 2),
latest AS (SELECT user_id, profile FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
    FROM user_log) WHERE rn = 1),
known AS (SELECT user_id FROM latest WHERE profile IS NOT NULL),
a AS (SELECT w.user_id, w.win FROM w JOIN flagged USING (user_id, win) JOIN known USING (user_id))
SELECT user_id, count(*) AS n_alerts, count(DISTINCT win) AS n_windows,
       make_timestamp(min(win) * 900000000) AS first_window, make_timestamp(max(win) * 900000000) AS last_window
FROM a GROUP BY user_id
