-- Row-change entries per (schema, table, event type) and the distinct batches holding them.
SELECT e.header->>'schemaName' AS schema_name, e.header->>'tableName' AS table_name,
       e.header->>'eventType' AS event_type, count(*) AS changes, count(DISTINCT b.id) AS batches
FROM (SELECT CAST(json_extract(decode(value), '$.id') AS BIGINT) AS id,
             unnest(CAST(json_extract(decode(value), '$.entries') AS JSON[])) AS e_json
      FROM service_messages
      WHERE topic = 'svc.binlog' AND value IS NOT NULL AND json_valid(decode(value))
        AND json_type(decode(value)) = 'OBJECT') b,
     LATERAL (SELECT b.e_json->>'entry_type' AS entry_type, b.e_json->'header' AS header) e
WHERE coalesce(b.id, 0) <> -1 AND e.entry_type = 'ROWDATA'
GROUP BY ALL
