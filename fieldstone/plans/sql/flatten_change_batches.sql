-- One row per entry of the change batches (id -1 and empty batches skipped).
WITH b AS (
  SELECT "partition", "offset", decode(value) AS v
  FROM service_messages
  WHERE topic = 'svc.binlog' AND value IS NOT NULL AND json_valid(decode(value))
    AND json_type(decode(value)) = 'OBJECT'
), live AS (
  SELECT "partition", "offset", v, CAST(v->>'id' AS BIGINT) AS batch_id,
         CAST(coalesce(json_array_length(v->'entries'), 0) AS BIGINT) AS n
  FROM b
  WHERE coalesce(CAST(v->>'id' AS BIGINT), 0) <> -1 AND coalesce(json_array_length(v->'entries'), 0) > 0
), entries AS (
  SELECT "partition", "offset", batch_id, CAST(i AS INTEGER) AS entry_index,
         json_extract(v, '$.entries[' || i || ']') AS e
  FROM live, range(live.n) AS t(i)
)
SELECT "partition", "offset", batch_id, entry_index, e->>'entry_type' AS entry_type,
       CASE e->>'entry_type' WHEN 'ROWDATA' THEN 'row_change' WHEN 'TRANSACTIONBEGIN' THEN 'transaction_begin'
            WHEN 'TRANSACTIONEND' THEN 'transaction_end' ELSE 'other' END AS kind,
       e->'header'->>'schemaName' AS schema_name, e->'header'->>'tableName' AS table_name,
       e->'header'->>'eventType' AS event_type, e->'header'->>'logfileName' AS logfile_name,
       e->'header'->>'logfileOffset' AS logfile_offset, e->>'body' AS body
FROM entries
