-- Stock by the day it came in: the newest purchase receipts that account for it, and what none accounts for.
WITH stock AS (
  SELECT sku, stock_qty, CAST(stock_value AS DOUBLE) / CAST(stock_qty AS DOUBLE) AS cost FROM products WHERE stock_qty > 0),
receipts AS (
  SELECT sku, move_date, sum(qty) AS came FROM stock_moves
  WHERE doc_type = 'PO' AND direction = 1 AND qty > 0 AND move_date < DATE '2024-07-01' GROUP BY ALL),
upto AS (  -- receipts of each day and all later ones
  SELECT a.sku, a.move_date, any_value(a.came) AS came, sum(b.came) AS since
  FROM receipts a JOIN receipts b ON a.sku = b.sku AND b.move_date >= a.move_date GROUP BY a.sku, a.move_date),
parts AS (
  SELECT s.sku, move_date, CASE WHEN since <= stock_qty THEN came ELSE came - (since - stock_qty) END AS units, cost
  FROM stock s JOIN upto u ON s.sku = u.sku
  UNION ALL
  SELECT s.sku, NULL, stock_qty - coalesce((SELECT sum(came) FROM receipts r WHERE r.sku = s.sku), 0), cost FROM stock s)
SELECT sku, move_date AS received_on, CAST(DATE '2024-07-01' - move_date AS INTEGER) AS age_days,
       CAST(units AS DECIMAL(38, 3)) AS units, CAST(units AS DOUBLE) * cost AS value
FROM parts WHERE units > 0
