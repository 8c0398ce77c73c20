-- Multiset difference of expected tokens and splitter tokens of the keys under test.
WITH recs AS (SELECT DISTINCT * FROM text_lines WHERE value IS NOT NULL),
parts AS (SELECT key, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []
                      ELSE string_split(rtrim(value, ','), ',') END AS toks FROM recs),
s AS (SELECT key, unnest(toks) AS token FROM parts),
g AS (SELECT key, token, count(*) AS n FROM token_checks WHERE polarity = 'present' GROUP BY ALL),
a AS (SELECT key, token, count(*) AS n FROM s
      WHERE EXISTS (SELECT 1 FROM token_checks c WHERE c.polarity = 'present' AND c.key IS NOT DISTINCT FROM s.key)
      GROUP BY ALL),
j AS (SELECT coalesce(g.key, a.key) AS key, coalesce(g.token, a.token) AS token,
             coalesce(g.n, 0) - coalesce(a.n, 0) AS d
      FROM g FULL OUTER JOIN a ON g.key IS NOT DISTINCT FROM a.key AND g.token = a.token)
SELECT CASE WHEN d > 0 THEN 'missing' ELSE 'unexpected' END AS side, key, token, abs(d) AS n
FROM j WHERE d <> 0
