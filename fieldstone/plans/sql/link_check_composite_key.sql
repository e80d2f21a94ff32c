-- 40-byte composite key per good link-check line: two JVM string hashes, eight big-endian ints.
WITH fields AS (
  SELECT json_extract_string(value, '$.md5url') AS md5url,
         json_extract_string(value, '$.sitecode') AS sitecode,
         json_extract_string(value, '$.status') AS status_t,
         json_extract_string(value, '$.code') AS code_t,
         json_extract_string(value, '$.sdate') AS sdate_t,
         json_extract_string(value, '$.type') AS type_t,
         json_extract_string(value, '$.free') AS free_t,
         json_extract_string(value, '$.close') AS close_t,
         json_extract_string(value, '$.queue') AS queue_t,
         json_extract_string(value, '$.scantype') AS scantype_t
  FROM link_checks
  WHERE value <> '' AND json_valid(value) AND json_type(value) = 'OBJECT'
), good AS (
  SELECT md5url, sitecode, CAST(status_t AS INTEGER) AS status, CAST(code_t AS INTEGER) AS code, CAST(sdate_t AS INTEGER) AS sdate, CAST(type_t AS INTEGER) AS type, CAST(free_t AS INTEGER) AS free, CAST(close_t AS INTEGER) AS close, CAST(queue_t AS INTEGER) AS queue, CAST(scantype_t AS INTEGER) AS scantype
  FROM fields
  WHERE md5url IS NOT NULL AND sitecode IS NOT NULL
    AND regexp_full_match(status_t, '[+-]?[0-9]+') AND TRY_CAST(status_t AS INTEGER) IS NOT NULL
    AND regexp_full_match(code_t, '[+-]?[0-9]+') AND TRY_CAST(code_t AS INTEGER) IS NOT NULL
    AND regexp_full_match(sdate_t, '[+-]?[0-9]+') AND TRY_CAST(sdate_t AS INTEGER) IS NOT NULL
    AND regexp_full_match(type_t, '[+-]?[0-9]+') AND TRY_CAST(type_t AS INTEGER) IS NOT NULL
    AND regexp_full_match(free_t, '[+-]?[0-9]+') AND TRY_CAST(free_t AS INTEGER) IS NOT NULL
    AND regexp_full_match(close_t, '[+-]?[0-9]+') AND TRY_CAST(close_t AS INTEGER) IS NOT NULL
    AND regexp_full_match(queue_t, '[+-]?[0-9]+') AND TRY_CAST(queue_t AS INTEGER) IS NOT NULL
    AND regexp_full_match(scantype_t, '[+-]?[0-9]+') AND TRY_CAST(scantype_t AS INTEGER) IS NOT NULL
)
SELECT unhex(printf('%08x%08x%08x%08x%08x%08x%08x%08x%08x%08x',
         list_reduce(list_transform(list_filter(string_split(md5url, ''), lambda c: c <> ''), lambda c: unicode(c)::BIGINT), lambda h, u: CASE WHEN u < 65536 THEN (h * 31 + u) % 4294967296 ELSE (((h * 31 + 55296 + ((u - 65536) >> 10)) % 4294967296) * 31 + 56320 + ((u - 65536) & 1023)) % 4294967296 END, 0::BIGINT), list_reduce(list_transform(list_filter(string_split(sitecode, ''), lambda c: c <> ''), lambda c: unicode(c)::BIGINT), lambda h, u: CASE WHEN u < 65536 THEN (h * 31 + u) % 4294967296 ELSE (((h * 31 + 55296 + ((u - 65536) >> 10)) % 4294967296) * 31 + 56320 + ((u - 65536) & 1023)) % 4294967296 END, 0::BIGINT), status & 4294967295, code & 4294967295, sdate & 4294967295, type & 4294967295, free & 4294967295, close & 4294967295, queue & 4294967295, scantype & 4294967295)) AS row_key,
       md5url, sitecode, status, code, sdate, type, free, close, queue, scantype
FROM good
