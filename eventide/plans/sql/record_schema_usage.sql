-- Records per Avro topic and header schema id, and whether the id is registered for the topic.
WITH r AS (
  SELECT topic,
         CASE WHEN octet_length(value) >= 5 THEN
              CAST(CASE WHEN CAST(('0x' || substr(hex(value), 3, 8)) AS UINTEGER) >= 2147483648
                        THEN CAST(CAST(('0x' || substr(hex(value), 3, 8)) AS UINTEGER) AS BIGINT) - 4294967296
                        ELSE CAST(CAST(('0x' || substr(hex(value), 3, 8)) AS UINTEGER) AS BIGINT) END AS INTEGER)
         END AS schema_id
  FROM raw_records WHERE topic IN ('transactions', 'users', 'users_rekeyed'))
SELECT r.topic, r.schema_id, count(*) AS n_records,
       EXISTS (SELECT 1 FROM registry_schemas g WHERE g.schema_id = r.schema_id
               AND g.subject = r.topic || '-value') AS registered
FROM r GROUP BY r.topic, r.schema_id
