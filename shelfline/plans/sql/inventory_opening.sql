-- Opening stock of June 2024 for department 1.
WITH p AS (
  SELECT sku, qty AS a FROM stock_snapshots WHERE trim(snap_month) = '202404' AND substr(warehouse, 4, 1) = '1'
  UNION ALL
  SELECT sku, qty * direction FROM stock_moves
  WHERE move_date >= DATE '2024-04-01' AND move_date < DATE '2024-06-01' AND substr(warehouse, 4, 1) = '1')
SELECT sku, CAST(sum(a) AS DECIMAL(38,3)) AS opening FROM p GROUP BY sku
