-- The alarm archive's content: one 40-field line and event hour per usable alarm message (load time fixed).
WITH m AS (
  SELECT "partition", "offset", decode(value) AS v
  FROM vehicle_messages
  WHERE topic = 'veh.alarm' AND value IS NOT NULL AND json_valid(decode(value))
    AND json_type(decode(value)) = 'OBJECT'
)
SELECT "partition", "offset", strftime(timezone('Asia/Shanghai', to_timestamp(coalesce(CAST(v->'Alarm'->>'TimeStamp' AS BIGINT), 0))), '%Y%m%d%H') AS event_hour, concat_ws(chr(9),
  coalesce(v->>'ProcessKey', ''),
  coalesce(v->>'DevID', ''),
  CAST(coalesce(CAST(v->>'DevItnlID' AS BIGINT), 0) AS VARCHAR),
  CAST(coalesce(CAST(v->>'VehicleItnlID' AS BIGINT), 0) AS VARCHAR),
  CAST(coalesce(CAST(v->>'DriverItnlID' AS BIGINT), 0) AS VARCHAR),
  CAST(coalesce(CAST(v->>'DepID' AS BIGINT), 0) AS VARCHAR),
  coalesce(v->>'TimeZone', ''),
  coalesce(v->>'MediaPath', ''),
  '0',
  CAST(coalesce(CAST(v->'Alarm'->>'AlertTypeID' AS INTEGER), 0) AS VARCHAR),
  CAST(coalesce(CAST(v->'Alarm'->>'Level' AS INTEGER), 0) AS VARCHAR),
  '2026-04-01 00:00:00.000',
  '2026-04-01 00:00:00.000',
  printf('%f', round(CAST(coalesce(CAST(v->'Alarm'->>'Speed' AS FLOAT), 0::FLOAT) AS DOUBLE), 6)),
  printf('%f', round(CAST(coalesce(CAST(v->'Alarm'->>'VuarSpeed' AS FLOAT), 0::FLOAT) AS DOUBLE), 6)),
  printf('%f', round(CAST(coalesce(CAST(v->'Alarm'->>'OriGPSSpeed' AS FLOAT), 0::FLOAT) AS DOUBLE), 6)),
  printf('%f', round(CAST(coalesce(CAST(v->'Alarm'->>'GsensorSpeed' AS FLOAT), 0::FLOAT) AS DOUBLE), 6)),
  coalesce(v->'Alarm'->'Position'->>'Address', ''),
  CASE WHEN coalesce(CAST(v->'Alarm'->'Position'->>'GPSValid' AS BOOLEAN), false) THEN 'true' ELSE 'false' END,
  CAST(coalesce(CAST(v->'Alarm'->'Position'->>'Stars' AS INTEGER), 0) AS VARCHAR),
  CAST(coalesce(CAST(v->'Alarm'->'Position'->>'ACC' AS INTEGER), 0) AS VARCHAR),
  CAST(coalesce(CAST(v->'Alarm'->'Position'->>'GSMSig' AS INTEGER), 0) AS VARCHAR),
  printf('%f', round(CAST(coalesce(CAST(v->'Alarm'->'Position'->>'Lat' AS FLOAT), 0::FLOAT) AS DOUBLE), 6)),
  printf('%f', round(CAST(coalesce(CAST(v->'Alarm'->'Position'->>'Lon' AS FLOAT), 0::FLOAT) AS DOUBLE), 6)),
  printf('%f', round(CAST(coalesce(CAST(v->'Alarm'->'Position'->>'Angle' AS FLOAT), 0::FLOAT) AS DOUBLE), 6)),
  CAST(coalesce(CAST(v->'Alarm'->>'TimeStamp' AS BIGINT), 0) AS VARCHAR),
  strftime(timezone('Asia/Shanghai', to_timestamp(coalesce(CAST(v->'Alarm'->>'TimeStamp' AS BIGINT), 0))), '%Y%m%d%H'),
  '0',
  '0',
  '0',
  '0',
  '0',
  '',
  '-1',
  '0',
  '',
  '0',
  '0',
  'AI',
  coalesce(v->'Alarm'->>'AlertType', '')) AS line
FROM m
