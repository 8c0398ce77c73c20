-- Splitter tokens as UTF-8 key and value bytes, identified by source record and position.
WITH recs AS (SELECT DISTINCT * FROM text_lines WHERE value IS NOT NULL),
parts AS (SELECT kafka_partition, kafka_offset, key,
                 CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []
                      ELSE string_split(rtrim(value, ','), ',') END AS toks
          FROM recs),
s AS (SELECT kafka_partition, kafka_offset, key, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position,
             unnest(toks) AS token FROM parts)
SELECT kafka_partition AS source_partition, kafka_offset AS source_offset, position,
       encode(key) AS key, encode(token) AS value
FROM s
