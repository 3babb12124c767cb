-- Combos makeable from stock of direct outside components, summed over components.
WITH e AS (SELECT DISTINCT parent_sku, component_sku, component_qty FROM bom_edges WHERE component_qty <> 0),
c AS (SELECT DISTINCT product_combo AS combo FROM planner_loads),
m AS (SELECT DISTINCT combo, trim(s) AS sku FROM (SELECT combo, unnest(string_split(combo, '/')) AS s FROM c) WHERE trim(s) <> ''),
x AS (SELECT m.combo, CAST(pr.stock_qty AS DOUBLE) / CAST(e.component_qty AS DOUBLE) AS q
      FROM m JOIN e ON e.parent_sku = m.sku JOIN products pr ON pr.sku = e.component_sku
      WHERE NOT EXISTS (SELECT 1 FROM m m2 WHERE m2.combo = m.combo AND m2.sku = e.component_sku))
SELECT c.combo, coalesce((SELECT sum(q) FROM x WHERE x.combo = c.combo), 0.0) AS equivalent FROM c
