-- Sellers with a charge in the last seven days, for every region and calendar day, compared with the day before.
WITH charges AS (
    SELECT ops_region, seller_id, CAST(timezone('Asia/Shanghai', CAST(charged_at AS TIMESTAMPTZ)) AS DATE) AS day FROM charge_records
), days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM charges
), active AS (
    SELECT DISTINCT c.ops_region, c.seller_id, CAST(c.day + n AS DATE) AS day
    FROM charges c, (SELECT CAST(unnest(range(7)) AS INTEGER) AS n)
    WHERE seller_id IS NOT NULL
)
SELECT r.ops_region, d.day,
       (SELECT count(*) FROM active a WHERE a.ops_region IS NOT DISTINCT FROM r.ops_region AND a.day = d.day) AS active,
       (SELECT count(*) FROM active a WHERE a.ops_region IS NOT DISTINCT FROM r.ops_region AND a.day = d.day AND NOT EXISTS (
           SELECT 1 FROM active b WHERE b.ops_region IS NOT DISTINCT FROM a.ops_region AND b.seller_id = a.seller_id AND b.day = a.day - 1)) AS gained,
       (SELECT count(*) FROM active a WHERE a.ops_region IS NOT DISTINCT FROM r.ops_region AND a.day = d.day - 1 AND NOT EXISTS (
           SELECT 1 FROM active b WHERE b.ops_region IS NOT DISTINCT FROM a.ops_region AND b.seller_id = a.seller_id AND b.day = a.day + 1)) AS lost
FROM (SELECT DISTINCT ops_region FROM charges) r, days d
