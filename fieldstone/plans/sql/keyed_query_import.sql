WITH totals AS (
  SELECT ops_region, seller_id, count(*) AS charges, sum(amount) AS total FROM charge_records GROUP BY ALL),
cells AS (
  SELECT encode(coalesce(ops_region, '') || '|' || coalesce(seller_id::VARCHAR, '')) AS row_key,
         unnest(['ops_region', 'seller_id', 'charges', 'total']) AS qualifier,
         unnest([ops_region, seller_id::VARCHAR, charges::VARCHAR, total::VARCHAR]) AS value
  FROM totals)
SELECT row_key, 'cf' AS family, qualifier, min(value) AS value FROM cells WHERE value IS NOT NULL GROUP BY ALL
