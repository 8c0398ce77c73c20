-- Tokens of each record split on commas, trailing empty tokens removed.
WITH recs AS (SELECT DISTINCT * FROM text_lines WHERE value IS NOT NULL),
parts AS (SELECT kafka_partition, kafka_offset, key,
                 CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []
                      ELSE string_split(rtrim(value, ','), ',') END AS toks
          FROM recs)
SELECT kafka_partition, kafka_offset, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position,
       key, unnest(toks) AS token
FROM parts
