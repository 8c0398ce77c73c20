-- Unalerted records with a record of another country less than 15 minutes away.
WITH recs AS (SELECT DISTINCT kafka_partition, kafka_offset, user_id, id, ts, country, epoch_us(ts) AS us
              FROM txn_log WHERE user_id IS NOT NULL AND country IS NOT NULL),
flagged AS (SELECT user_id, us // 900000000 AS win FROM recs GROUP BY ALL HAVING count(DISTINCT country) >= 2),
latest AS (SELECT user_id, profile FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
    FROM user_log) WHERE rn = 1),
known AS (SELECT user_id FROM latest WHERE profile IS NOT NULL)
SELECT a.kafka_partition, a.kafka_offset, a.user_id, a.id AS transaction_id, make_timestamp(a.us) AS ts, a.country,
       count(*) AS n_near, min(abs(a.us - b.us)) AS nearest_us
FROM recs a JOIN recs b ON a.user_id = b.user_id AND a.country <> b.country AND abs(a.us - b.us) < 900000000
WHERE a.user_id IN (SELECT user_id FROM known)
  AND NOT EXISTS (SELECT 1 FROM flagged f WHERE f.user_id = a.user_id AND f.win = a.us // 900000000)
GROUP BY ALL
