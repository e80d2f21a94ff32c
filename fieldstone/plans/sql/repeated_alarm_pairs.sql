-- Successive on-time type-2 alarms of one vehicle less than 20 s apart.
WITH m AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS v
  FROM vehicle_messages
  WHERE topic = 'veh.alarm' AND value IS NOT NULL AND json_valid(decode(value))
    AND json_type(decode(value)) = 'OBJECT'
), alarms AS (
  SELECT "partition", "offset", "timestamp", coalesce(v->>'ProcessKey', '') AS process_key,
         coalesce(CAST(v->'Alarm'->>'AlertTypeID' AS INTEGER), 0) AS alert_type_id,
         coalesce(v->'Alarm'->>'AlertType', '') AS alert_type,
         coalesce(CAST(v->'Alarm'->>'Level' AS INTEGER), 0) AS level,
         coalesce(CAST(v->'Alarm'->>'TimeStamp' AS BIGINT), 0) AS event_time,
         coalesce(CAST(v->'Alarm'->>'Speed' AS FLOAT), 0) AS speed,
         coalesce(CAST(v->'Alarm'->'Position'->>'Lat' AS FLOAT), 0) AS lat,
         coalesce(CAST(v->'Alarm'->'Position'->>'Lon' AS FLOAT), 0) AS lon,
         coalesce(CAST(v->'Alarm'->'Position'->>'GPSValid' AS BOOLEAN), false) AS gps_valid,
         CAST(coalesce(json_array_length(v->'StateList'), 0) AS INTEGER) AS state_count
  FROM m
), timed AS (
  SELECT a.*, (SELECT max(b.event_time) FROM alarms b WHERE b."timestamp" < a."timestamp") - a.event_time AS behind
  FROM alarms a
), on_time AS (
  SELECT * FROM timed WHERE behind IS NULL OR behind <= 1200
), ordered AS (
  SELECT process_key, "partition", "offset", event_time,
         lag("partition") OVER w AS p_partition, lag("offset") OVER w AS p_offset, lag(event_time) OVER w AS p_time
  FROM on_time
  WHERE alert_type_id = 2
  WINDOW w AS (PARTITION BY process_key ORDER BY event_time, "partition", "offset")
)
SELECT process_key, p_partition AS first_partition, p_offset AS first_offset, p_time AS first_time,
       "partition" AS second_partition, "offset" AS second_offset, event_time AS second_time
FROM ordered
WHERE p_time IS NOT NULL AND event_time - p_time < 20
