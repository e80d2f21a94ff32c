-- Checks, distinct URLs and failing codes per (sitecode, sdate, status) over every good line.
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
  SELECT md5url, sitecode, CAST(sdate_t AS INTEGER) AS sdate, CAST(status_t AS INTEGER) AS status,
         CAST(code_t AS INTEGER) AS code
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
SELECT sitecode, sdate, status, count(*) AS checks, count(DISTINCT md5url) AS urls,
       count(*) FILTER (WHERE code >= 400) AS failing_codes
FROM good
GROUP BY sitecode, sdate, status
