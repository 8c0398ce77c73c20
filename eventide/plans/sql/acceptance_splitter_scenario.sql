-- Per suite: checks, failed checks and the verdict of an acceptance run of the splitter.
WITH recs AS (SELECT DISTINCT * FROM text_lines WHERE value IS NOT NULL),
parts AS (SELECT key, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []
                      ELSE string_split(rtrim(value, ','), ',') END AS toks FROM recs),
s AS (SELECT key, unnest(toks) AS token FROM parts),
f AS (SELECT c.suite, CASE c.polarity WHEN 'present' THEN m.hit WHEN 'absent' THEN NOT m.hit ELSE false END AS ok
      FROM token_checks c, LATERAL (SELECT EXISTS (SELECT 1 FROM s WHERE s.key IS NOT DISTINCT FROM c.key
          AND s.token = c.token) AS hit) m)
SELECT suite, count(*) AS n_checks, count(*) FILTER (WHERE NOT ok) AS n_failed,
       count(*) FILTER (WHERE NOT ok) = 0 AS passed
FROM f GROUP BY suite
