-- One text cell per non-NULL column of each valid charge, keyed by salt and id (greatest text on a clash).
WITH keyed AS (
  SELECT *, unhex(printf('%04x%08x', ((CAST(serial_no AS BIGINT) % 10) + 10) % 10,
                         CAST(serial_no AS BIGINT) & 4294967295)) AS row_key
  FROM charge_records
  WHERE regexp_full_match(serial_no, '[+-]?[0-9]+')
    AND TRY_CAST(serial_no AS BIGINT) BETWEEN -2147483648 AND 2147483647
), cells AS (
  UNPIVOT (SELECT row_key, serial_no, CAST(trans_id AS VARCHAR) AS trans_id, ops_region,
                  CAST(seller_id AS VARCHAR) AS seller_id, CAST(buyer_id AS VARCHAR) AS buyer_id,
                  CAST(amount AS VARCHAR) AS amount, currency,
                  strftime(charged_at, '%Y-%m-%d %H:%M:%S.%f') AS charged_at, memo
           FROM keyed)
  ON serial_no, trans_id, ops_region, seller_id, buyer_id, amount, currency, charged_at, memo
  INTO NAME qualifier VALUE value
)
SELECT row_key, 'cf' AS family, qualifier, 1775001600000 AS ts, max(value) AS value
FROM cells
GROUP BY row_key, qualifier
