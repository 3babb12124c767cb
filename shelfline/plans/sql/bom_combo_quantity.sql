-- Base-unit stock per combo, ignoring edges whose parent is a member of the combo.
WITH RECURSIVE e AS (SELECT DISTINCT parent_sku, component_sku, component_qty FROM bom_edges),
c AS (SELECT DISTINCT product_combo AS combo FROM planner_loads),
m AS (SELECT DISTINCT combo, trim(s) AS sku FROM (SELECT combo, unnest(string_split(combo, '/')) AS s FROM c) WHERE trim(s) <> ''),
p(combo, sku, ancestor, rate, depth) AS (
  SELECT combo, sku, sku, CAST(1 AS DECIMAL(38,9)), 0 FROM m WHERE sku IN (SELECT sku FROM products)
  UNION ALL
  SELECT p.combo, p.sku, e.parent_sku, CAST(p.rate * e.component_qty AS DECIMAL(38,9)), p.depth + 1
  FROM p JOIN e ON e.component_sku = p.ancestor
  WHERE p.depth < 10 AND NOT EXISTS (SELECT 1 FROM m WHERE m.combo = p.combo AND m.sku = e.parent_sku))
SELECT c.combo, CAST(coalesce((SELECT sum(a.stock_qty * p.rate) FROM p JOIN products a ON a.sku = p.ancestor
                               WHERE p.combo = c.combo), 0) AS DECIMAL(38,9)) AS total
FROM c
