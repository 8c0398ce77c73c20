-- Verdicts of four fixed conditions over the alert output.
WITH recs AS (SELECT DISTINCT * FROM txn_log WHERE user_id IS NOT NULL),
w AS (SELECT *, epoch_us(ts) // 900000000 AS win FROM recs),
flagged AS (SELECT user_id, win FROM w GROUP BY user_id, win HAVING count(DISTINCT country) >= 2),
latest AS (SELECT user_id, profile FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
    FROM user_log) WHERE rn = 1),
known AS (SELECT user_id FROM latest WHERE profile IS NOT NULL),
a AS (SELECT w.user_id, w.id AS transaction_id, CAST(12 AS BIGINT) AS code,
             'Two transactions from different counties in short time succession' AS message
      FROM w JOIN flagged USING (user_id, win) JOIN known USING (user_id)),
s AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE code = 12) AS c1,
             count(*) FILTER (WHERE message = 'Two transactions from different counties in short time succession') AS c2,
             count(*) FILTER (WHERE user_id IS NOT NULL AND transaction_id IS NOT NULL) AS c3
      FROM a)
SELECT 'code_is_12' AS condition, 'all' AS quantifier, c1 AS n_matching, n AS n_total, c1 = n AS passed FROM s
UNION ALL SELECT 'message_fixed', 'all', c2, n, c2 = n FROM s
UNION ALL SELECT 'ids_present', 'all', c3, n, c3 = n FROM s
UNION ALL SELECT 'any_alert', 'any', n, n, n > 0 FROM s
