-- 8-byte big-endian signed keys of the rekeyed users topic; other lengths give no key.
SELECT kafka_partition, kafka_offset,
       CASE WHEN octet_length(key) = 8 THEN
            CAST(CASE WHEN CAST(('0x' || hex(key)) AS UBIGINT) >= CAST(9223372036854775808 AS UBIGINT)
                      THEN CAST(CAST(('0x' || hex(key)) AS UBIGINT) AS HUGEINT) - CAST(18446744073709551616 AS HUGEINT)
                      ELSE CAST(CAST(('0x' || hex(key)) AS UBIGINT) AS HUGEINT) END AS BIGINT) END AS user_key,
       coalesce(octet_length(key) = 8, false) AS key_ok
FROM raw_records WHERE topic = 'users_rekeyed'
