-- GPS points, first and last event time and top speed per vehicle and local day (Asia/Shanghai).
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
SELECT process_key, CAST(strftime(timezone('Asia/Shanghai', to_timestamp(event_time)), '%Y%m%d') AS INTEGER) AS day,
       count(*) AS points, min(event_time) AS first_time, max(event_time) AS last_time, max(speed) AS max_speed
FROM gps
GROUP BY ALL
