-- Expected (key, token) pairs absent from the splitter output.
WITH recs AS (SELECT DISTINCT * FROM text_lines WHERE value IS NOT NULL),
parts AS (SELECT key, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []
                      ELSE string_split(rtrim(value, ','), ',') END AS toks FROM recs),
s AS (SELECT key, unnest(toks) AS token FROM parts)
SELECT c.check_id, c.suite, c.key, c.token FROM token_checks c
WHERE c.polarity = 'present' AND NOT EXISTS (
  SELECT 1 FROM s WHERE s.key IS NOT DISTINCT FROM c.key AND s.token = c.token)
