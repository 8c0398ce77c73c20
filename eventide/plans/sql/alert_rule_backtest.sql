-- Flagged windows, users and alerts of each rule, and its difference from the present one.
WITH recs AS (SELECT DISTINCT * FROM txn_log WHERE user_id IS NOT NULL),
latest AS (SELECT user_id, profile FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
    FROM user_log) WHERE rn = 1),
known AS (SELECT user_id FROM latest WHERE profile IS NOT NULL),
widths AS (SELECT unnest([5, 15, 30, 60]) AS window_minutes),
least AS (SELECT unnest([2, 3]) AS min_countries),
placed AS (SELECT r.kafka_partition, r.kafka_offset, user_id, country, window_minutes,
                  epoch_us(ts) // (window_minutes * 60000000::BIGINT) AS win
           FROM recs r JOIN known USING (user_id), widths),
counted AS (SELECT user_id, window_minutes, win, count(DISTINCT country) AS n FROM placed GROUP BY ALL),
marked AS (SELECT p.*, min_countries, n >= min_countries AS hit
           FROM placed p JOIN counted USING (user_id, window_minutes, win), least),
present AS (SELECT kafka_partition, kafka_offset, hit AS now FROM marked WHERE window_minutes = 15 AND min_countries = 2)
SELECT window_minutes, min_countries, count(DISTINCT (user_id, win)) FILTER (hit) AS n_windows,
       count(DISTINCT user_id) FILTER (hit) AS n_users, count(*) FILTER (hit) AS n_alerts,
       count(*) FILTER (hit AND NOT now) AS n_added, count(*) FILTER (now AND NOT hit) AS n_dropped
FROM marked JOIN present USING (kafka_partition, kafka_offset)
GROUP BY ALL
