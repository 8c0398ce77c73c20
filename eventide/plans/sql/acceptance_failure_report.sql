-- Failed acceptance checks of both services, each with the text for its assertion.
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
lines AS (SELECT DISTINCT * FROM text_lines WHERE value IS NOT NULL),
parts AS (SELECT key, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []
                      ELSE string_split(rtrim(value, ','), ',') END AS toks FROM lines),
s AS (SELECT key, unnest(toks) AS token FROM parts),
verdicts AS (
    SELECT 'alerts' AS service, CAST(check_id AS VARCHAR) AS check_name, polarity AS assertion, suite,
           EXISTS (SELECT 1 FROM a WHERE a.user_id IS NOT DISTINCT FROM c.user_id AND a.transaction_id = c.transaction_id
                                     AND a.code = c.code AND a.message = c.message) AS hit
    FROM alert_checks c
    UNION ALL
    SELECT 'splitter', CAST(check_id AS VARCHAR), polarity, suite,
           EXISTS (SELECT 1 FROM s WHERE s.key IS NOT DISTINCT FROM c.key AND s.token = c.token)
    FROM token_checks c
    UNION ALL
    SELECT 'alerts', 'any_alert', 'condition', NULL, EXISTS (SELECT 1 FROM a)
)
-- The other conditions hold for every alert that the query above can make.
SELECT service, check_name, assertion, suite,
       CASE assertion WHEN 'absent' THEN 'Forbidden record found' ELSE 'Key-Value pair does not match' END AS message
FROM verdicts WHERE hit = (assertion = 'absent')
