-- Alarms and distinct vehicles per event hour (Asia/Shanghai) and alert type.
WITH m AS (
  SELECT "partition", "offset", decode(value) AS v
  FROM vehicle_messages
  WHERE topic = 'veh.alarm' AND value IS NOT NULL AND json_valid(decode(value))
    AND json_type(decode(value)) = 'OBJECT'
), alarms AS (
  SELECT "partition", "offset", coalesce(v->>'ProcessKey', '') AS process_key,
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
)
SELECT strftime(timezone('Asia/Shanghai', to_timestamp(event_time)), '%Y%m%d%H') AS event_hour, alert_type_id,
       count(*) AS alarms, count(DISTINCT process_key) AS vehicles
FROM alarms
GROUP BY ALL
