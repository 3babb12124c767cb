-- Base units of each product held by each ancestor, summed over paths.
WITH RECURSIVE e AS (SELECT DISTINCT parent_sku, component_sku, component_qty FROM bom_edges),
p(sku, ancestor, rate, depth) AS (
  SELECT sku, sku, CAST(1 AS DECIMAL(38,9)), 0 FROM products
  UNION ALL
  SELECT p.sku, e.parent_sku, CAST(p.rate * e.component_qty AS DECIMAL(38,9)), p.depth + 1
  FROM p JOIN e ON e.component_sku = p.ancestor WHERE p.depth < 10)
SELECT sku, ancestor, CAST(sum(rate) AS DECIMAL(38,9)) AS rate FROM p GROUP BY sku, ancestor
