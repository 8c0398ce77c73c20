-- Forbidden (key, token) pairs present in the splitter output, with their count.
WITH recs AS (SELECT DISTINCT * FROM text_lines WHERE value IS NOT NULL),
parts AS (SELECT key, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []
                      ELSE string_split(rtrim(value, ','), ',') END AS toks FROM recs),
s AS (SELECT key, unnest(toks) AS token FROM parts)
SELECT c.check_id, c.suite, c.key, c.token, count(*) AS n_matches
FROM token_checks c JOIN s ON s.key IS NOT DISTINCT FROM c.key AND s.token = c.token
WHERE c.polarity = 'absent' GROUP BY ALL
