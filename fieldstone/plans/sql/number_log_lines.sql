-- Each log file's good records numbered from 0 by (line_no, epoch_s, partition, offset).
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
SELECT "partition", "offset", file_id,
       row_number() OVER (PARTITION BY file_id ORDER BY line_no, epoch_s, "partition", "offset") - 1 AS line_index
FROM records
