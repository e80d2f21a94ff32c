-- Charge rows per operating region, NULL region as one group.
SELECT ops_region, count(*) AS rows FROM charge_records GROUP BY ops_region
