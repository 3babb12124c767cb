-- Settled, unvoided gas-cylinder points per trimmed phone for 2024.
WITH s AS (SELECT phone, sku, qty AS quantity, amount FROM {{store_member_lines}} t
           WHERE sale_date < DATE '2024-06-29' AND year(sale_date) = 2024),
w AS (SELECT phone, sku, quantity, amount FROM {{web_member_lines}} t
      WHERE order_date < DATE '2024-06-21' AND order_date >= DATE '2024-01-01' AND year(order_date) = 2024),
mult AS (SELECT e.parent_sku AS sku, sum(e.component_qty) AS multiplier
         FROM (SELECT DISTINCT parent_sku, component_sku, component_qty FROM bom_edges) e
         WHERE e.component_sku IN (SELECT sku FROM products WHERE category_2 = 'Gas Cylinder')
         GROUP BY e.parent_sku),
l AS (SELECT trim(phone) AS phone, sku, quantity, amount FROM s UNION ALL
      SELECT trim(phone) AS phone, sku, quantity, amount FROM w)
SELECT l.phone, CAST(sum(l.quantity * coalesce(m.multiplier, 1)) AS DECIMAL(38,3)) AS points
FROM l LEFT JOIN mult m ON m.sku = l.sku
WHERE (l.sku IN (SELECT sku FROM products WHERE category_2 = 'Gas Cylinder') OR m.multiplier IS NOT NULL)
  AND l.amount > 0 AND length(l.phone) = 10
GROUP BY l.phone
