-- Member order lines of both channels, net of voids, bundles split one level.
WITH pos AS (SELECT DISTINCT * FROM pos_lines),
pos_void AS (SELECT DISTINCT sale_date, store_code, till_no, txn_no FROM void_records WHERE channel = 'pos'),
store AS (
  SELECT 'store' AS channel,
         p.store_code || '|' || p.till_no || '|' || p.txn_no || '|' || strftime(p.sale_date, '%Y-%m-%d') AS source_ref,
         p.line_no, p.sku, m.phone, p.sale_date AS order_date, p.qty AS quantity, p.amount
  FROM pos p JOIN members m ON rtrim(p.member_code) = rtrim(m.member_code)
  WHERE p.sale_type = '01' AND p.amount >= 0
    AND NOT EXISTS (SELECT 1 FROM pos_void v WHERE v.sale_date = p.sale_date AND v.store_code = p.store_code
                    AND v.till_no = p.till_no AND v.txn_no = p.txn_no)),
hdr AS (SELECT DISTINCT * FROM web_orders),
wl AS (SELECT DISTINCT * FROM web_order_lines),
web_void AS (SELECT DISTINCT external_order_no, sku FROM void_records WHERE channel = 'web'),
web AS (
  SELECT 'web' AS channel, l.order_no AS source_ref, l.line_no, l.sku, trim(h.member_phone) AS phone,
         h.order_date, CAST(l.qty + coalesce(l.qty_extra, 0) AS DECIMAL(18,3)) AS quantity, l.amount
  FROM wl l JOIN hdr h ON l.order_no = h.order_no AND l.order_type = h.order_type
  WHERE trim(h.confirmed) = 'Y' AND (h.customer_code LIKE 'EC%' OR h.customer_code LIKE 'APP%')
    AND l.amount >= 0
    AND NOT EXISTS (SELECT 1 FROM web_void v WHERE v.external_order_no = l.external_order_no AND v.sku = l.sku)),
both_ch AS (SELECT * FROM store UNION ALL SELECT * FROM web),
comps AS (
  SELECT DISTINCT e.parent_sku, e.component_sku, e.component_qty
  FROM bom_edges e JOIN products p ON p.sku = e.parent_sku AND p.product_type = 'V'),
exploded AS (
  SELECT b.channel, b.source_ref, b.line_no,
         coalesce(c.component_sku, b.sku) AS sku,
         CASE WHEN c.parent_sku IS NOT NULL THEN b.sku END AS bundle_sku,
         b.phone, b.order_date,
         CAST(CASE WHEN c.parent_sku IS NOT NULL THEN b.quantity * c.component_qty ELSE b.quantity END AS DECIMAL(18,3)) AS quantity,
         b.amount
  FROM both_ch b LEFT JOIN comps c ON c.parent_sku = b.sku)
SELECT DATE '2024-07-01' AS run_date, x.channel, x.source_ref, x.line_no, x.sku, x.bundle_sku,
       p.product_name, p.category_1, p.category_2, x.phone, x.order_date, x.quantity, x.amount
FROM exploded x LEFT JOIN products p ON p.sku = x.sku
WHERE length(x.phone) = 10 AND NOT regexp_matches(x.phone, '[/A-Za-z]')
