-- The 32-field tab-separated GPS warehouse line of each usable message (load time fixed).
-- Six decimals, ties rounded half-up (away from zero).
WITH m AS (
  SELECT "partition", "offset", decode(value) AS v
  FROM vehicle_messages
  WHERE topic = 'veh.gps' AND value IS NOT NULL AND json_valid(decode(value))
    AND json_type(decode(value)) = 'OBJECT'
)
SELECT "partition", "offset", concat_ws(chr(9),
  coalesce(v->>'processKey', 'null'),
  coalesce(v->>'devId', 'null'),
  CAST(coalesce(CAST(v->>'devItnlID' AS INTEGER), 0) AS VARCHAR),
  CAST(coalesce(CAST(v->>'vehicleItnlID' AS INTEGER), 0) AS VARCHAR),
  CAST(coalesce(CAST(v->>'driverItnlID' AS INTEGER), 0) AS VARCHAR),
  coalesce(v->>'simNo', 'null'),
  coalesce(v->>'plateNo', 'null'),
  CAST(coalesce(CAST(v->>'depId' AS INTEGER), 0) AS VARCHAR),
  coalesce(v->>'timezone', 'null'),
  printf('%f', round(CAST(coalesce(CAST(CAST(v->>'mileage' AS INTEGER) AS FLOAT), 0::FLOAT) AS DOUBLE), 6)),
  coalesce(v->>'tireTemp', 'null'),
  coalesce(v->>'tirePressure', 'null'),
  CAST(coalesce(CAST(v->>'brake' AS INTEGER), 0) AS VARCHAR),
  CAST(coalesce(CAST(v->>'acc' AS INTEGER), 0) AS VARCHAR),
  CAST(coalesce(CAST(v->>'gsmSig' AS INTEGER), 0) AS VARCHAR),
  printf('%f', round(CAST(coalesce(CAST(v->>'speed' AS FLOAT), 0::FLOAT) AS DOUBLE), 6)),
  printf('%f', round(CAST(coalesce(CAST(v->>'vuarSpeed' AS FLOAT), 0::FLOAT) AS DOUBLE), 6)),
  printf('%f', round(CAST(coalesce(CAST(v->>'oriGPSSpeed' AS FLOAT), 0::FLOAT) AS DOUBLE), 6)),
  printf('%f', round(CAST(coalesce(CAST(v->>'gsensorSpeed' AS FLOAT), 0::FLOAT) AS DOUBLE), 6)),
  coalesce(v->>'address', 'null'),
  CASE WHEN coalesce(CAST(v->>'gpsValid' AS BOOLEAN), false) THEN '1' ELSE '0' END,
  '0',
  printf('%f', round(CAST(coalesce(CAST(v->>'lat' AS FLOAT), 0::FLOAT) AS DOUBLE), 6)),
  printf('%f', round(CAST(coalesce(CAST(v->>'lon' AS FLOAT), 0::FLOAT) AS DOUBLE), 6)),
  printf('%f', round(CAST(coalesce(CAST(v->>'alt' AS FLOAT), 0::FLOAT) AS DOUBLE), 6)),
  '0',
  '0.000000',
  '0.000000',
  '2026-04-01 00:00:00.000',
  '2026-04-01 00:00:00.000',
  'AI',
  CAST(coalesce(CAST(v->>'time' AS BIGINT), 0) AS VARCHAR)) AS line
FROM m
