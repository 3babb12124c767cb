-- Edges on upward paths from each component, depth at most 10.
WITH RECURSIVE e AS (SELECT DISTINCT parent_sku, component_sku, component_qty FROM bom_edges),
f(sku, node, depth) AS (
  SELECT DISTINCT component_sku, component_sku, 0 FROM e
  UNION
  SELECT f.sku, e.parent_sku, f.depth + 1 FROM f JOIN e ON e.component_sku = f.node WHERE f.depth < 10)
SELECT DISTINCT f.sku, e.parent_sku, e.component_sku, e.component_qty
FROM f JOIN e ON e.component_sku = f.node WHERE f.depth < 10
