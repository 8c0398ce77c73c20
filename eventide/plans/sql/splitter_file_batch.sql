-- Tokens of every record's value with line breaks replaced by spaces, read as unkeyed lines.
WITH recs AS (SELECT DISTINCT * FROM text_lines WHERE value IS NOT NULL),
lines AS (SELECT replace(replace(value, chr(13), ' '), chr(10), ' ') AS value FROM recs),
parts AS (SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []
                      ELSE string_split(rtrim(value, ','), ',') END AS toks FROM lines)
SELECT CAST(NULL AS VARCHAR) AS key, unnest(toks) AS token,
       CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position
FROM parts
