-- Distinct sellers over all regions at or before each region (byte order, NULL first).
SELECT g.ops_region,
       (SELECT count(DISTINCT c.seller_id) FROM charge_records c
        WHERE c.ops_region IS NULL
           OR (g.ops_region IS NOT NULL AND c.ops_region <= g.ops_region)) AS sellers_so_far
FROM (SELECT DISTINCT ops_region FROM charge_records) g
