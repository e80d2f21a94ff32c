-- Batches that begin a transaction and never end it, with their row-change count.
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
SELECT "partition", "offset", batch_id,
       CAST(count(*) FILTER (WHERE e->>'entry_type' = 'ROWDATA') AS INTEGER) AS row_changes
FROM entries
GROUP BY "partition", "offset", batch_id
HAVING count(*) FILTER (WHERE e->>'entry_type' = 'TRANSACTIONBEGIN') > 0
   AND count(*) FILTER (WHERE e->>'entry_type' = 'TRANSACTIONEND') = 0
