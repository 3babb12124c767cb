-- Till lines with virtual bundles split one level into components.
WITH p AS (SELECT DISTINCT * FROM pos_lines),
c AS (SELECT DISTINCT e.parent_sku, e.component_sku, e.component_qty
      FROM bom_edges e JOIN products pr ON pr.sku = e.parent_sku AND pr.product_type = 'V')
SELECT p.sale_date, p.store_code, p.till_no, p.txn_no, p.line_no,
       coalesce(c.component_sku, p.sku) AS sku,
       CASE WHEN c.parent_sku IS NOT NULL THEN p.sku END AS bundle_sku,
       CAST(CASE WHEN c.parent_sku IS NOT NULL THEN p.qty * c.component_qty ELSE p.qty END AS DECIMAL(18,3)) AS qty,
       p.amount
FROM p LEFT JOIN c ON c.parent_sku = p.sku
