-- Unit costs recorded for May 2024.
SELECT DISTINCT sku, unit_cost FROM stock_snapshots WHERE trim(snap_month) = '202405' AND unit_cost IS NOT NULL
