-- Exact distinct non-NULL sellers per operating region.
SELECT ops_region, count(DISTINCT seller_id) AS sellers FROM charge_records GROUP BY ops_region
