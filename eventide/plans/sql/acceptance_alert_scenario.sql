-- Per suite: checks, failed checks and the verdict of an acceptance run of the alert job.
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
f AS (SELECT c.suite, CASE c.polarity WHEN 'present' THEN m.hit WHEN 'absent' THEN NOT m.hit ELSE false END AS ok
      FROM alert_checks c, LATERAL (SELECT EXISTS (SELECT 1 FROM a WHERE a.user_id IS NOT DISTINCT FROM c.user_id
          AND a.transaction_id IS NOT DISTINCT FROM c.transaction_id AND a.code IS NOT DISTINCT FROM c.code
          AND a.message IS NOT DISTINCT FROM c.message) AS hit) m)
SELECT suite, count(*) AS n_checks, count(*) FILTER (WHERE NOT ok) AS n_failed,
       count(*) FILTER (WHERE NOT ok) = 0 AS passed
FROM f GROUP BY suite
