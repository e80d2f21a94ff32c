-- First GPS point per vehicle and 20 s tumbling event-time window, with the point count.
-- Times are UTC wall-clock values without a zone.
WITH m AS (
  SELECT "partition", "offset", decode(value) AS v
  FROM vehicle_messages
  WHERE topic = 'veh.gps' AND value IS NOT NULL AND json_valid(decode(value))
    AND json_type(decode(value)) = 'OBJECT'
), gps AS (
  SELECT "partition", "offset", v->>'processKey' AS process_key, v->>'devId' AS dev_id,
         coalesce(CAST(v->>'vehicleItnlID' AS INTEGER), 0) AS vehicle_itnl_id,
         coalesce(CAST(v->>'time' AS BIGINT), 0) AS event_time,
         coalesce(CAST(v->>'mileage' AS INTEGER), 0) AS mileage,
         coalesce(CAST(v->>'speed' AS FLOAT), 0) AS speed,
         coalesce(CAST(v->>'lat' AS FLOAT), 0) AS lat,
         coalesce(CAST(v->>'lon' AS FLOAT), 0) AS lon,
         coalesce(CAST(v->>'gpsValid' AS BOOLEAN), false) AS gps_valid,
         v->>'address' AS address
  FROM m
)
SELECT process_key, (to_timestamp((event_time // 20) * 20) AT TIME ZONE 'UTC') AS window_start,
       arg_min("partition", (event_time, "partition", "offset")) AS "partition",
       arg_min("offset", (event_time, "partition", "offset")) AS "offset",
       arg_min(lat, (event_time, "partition", "offset")) AS lat,
       arg_min(lon, (event_time, "partition", "offset")) AS lon,
       arg_min(speed, (event_time, "partition", "offset")) AS speed, count(*) AS points
FROM gps
GROUP BY process_key, event_time // 20
