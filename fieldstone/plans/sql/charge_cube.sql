WITH charges AS (
  SELECT currency, ops_region, seller_id, amount,
         strftime(charged_at AT TIME ZONE 'Asia/Shanghai', '%Y%m%d')::INT AS day
  FROM charge_records)
SELECT currency, ops_region, day, GROUPING(ops_region) = 1 AS all_regions, GROUPING(day) = 1 AS all_days,
       count(*) AS charges, sum(amount)::DECIMAL(22, 2) AS amount, count(DISTINCT seller_id) AS sellers
FROM charges
GROUP BY GROUPING SETS ((currency, ops_region, day), (currency, ops_region), (currency, day), (currency))
