-- First on-time alarm and alarm count per vehicle and 20 s window sliding by 5 s.
-- Times are UTC wall-clock values without a zone.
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
), windowed AS (
  SELECT o.*, (o.event_time // 5) * 5 - 5 * j AS start_s
  FROM on_time o, (SELECT unnest([0, 1, 2, 3]) AS j) s
)
SELECT process_key, (to_timestamp(start_s) AT TIME ZONE 'UTC') AS window_start, (to_timestamp(start_s + 20) AT TIME ZONE 'UTC') AS window_end,
       arg_min("partition", (event_time, "partition", "offset")) AS first_partition,
       arg_min("offset", (event_time, "partition", "offset")) AS first_offset, count(*) AS alarms
FROM windowed
GROUP BY process_key, start_s
