-- Good log records re-joined with the body masked (ID numbers, then mobile numbers).
WITH records AS (
SELECT "partition", "offset", f.system, f.ip, f.log_path, f.file_id,
       CAST(f.line_no AS BIGINT) AS line_no, CAST(f.epoch_s AS BIGINT) AS epoch_s, f.body
FROM (SELECT "partition", "offset",
             regexp_extract(decode(value),
               '^(.*?)\|@#&\|(.*?)\|@#&\|(.*?)\|@#&\|(.*?)\|@#&\|(.*?)\|@#&\|(.*?)\|@#&\|(.*)$',
               ['system', 'ip', 'log_path', 'file_id', 'line_no', 'epoch_s', 'body'], 's') AS f
      FROM service_messages
      WHERE topic = 'svc.applog' AND value IS NOT NULL
        AND regexp_matches(decode(value),
               '^(.*?)\|@#&\|(.*?)\|@#&\|(.*?)\|@#&\|(.*?)\|@#&\|(.*?)\|@#&\|(.*?)\|@#&\|(.*)$', 's')) t
WHERE regexp_full_match(f.line_no, '[+-]?[0-9]+') AND regexp_full_match(f.epoch_s, '[+-]?[0-9]+')
  AND TRY_CAST(f.line_no AS BIGINT) IS NOT NULL AND TRY_CAST(f.epoch_s AS BIGINT) IS NOT NULL
)
SELECT "partition", "offset",
       concat_ws('|@#&|', system, ip, log_path, file_id, CAST(line_no AS VARCHAR), CAST(epoch_s AS VARCHAR),
         regexp_replace(regexp_replace(body, '(?:1[1-5]|2[1-3]|3[1-7]|4[1-6]|5[0-4]|6[1-5]|71|81|82|91)[0-9]{4}(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:[012][1-9]|30|31)[0-9]{3}[0-9xX]', '{', 'g'), '1[354789][0-9]{9}', '{', 'g')) AS value
FROM records
