-- Net monthly quantity per department-3 sku, gap-free through 2024-06.
WITH s AS (
  SELECT p.sku, date_trunc('month', p.sale_date)::DATE AS month, p.qty
  FROM (SELECT DISTINCT * FROM pos_lines) p
  WHERE NOT EXISTS (SELECT 1 FROM void_records v WHERE v.channel = 'pos' AND v.sale_date = p.sale_date
                    AND v.store_code = p.store_code AND v.till_no = p.till_no AND v.txn_no = p.txn_no)),
w AS (
  SELECT l.sku, date_trunc('month', h.order_date)::DATE AS month, l.qty + coalesce(l.qty_extra, 0) AS qty
  FROM (SELECT DISTINCT * FROM web_order_lines) l
  JOIN (SELECT DISTINCT * FROM web_orders) h ON h.order_no = l.order_no AND h.order_type = l.order_type
  WHERE trim(h.confirmed) = 'Y'
    AND NOT EXISTS (SELECT 1 FROM void_records v WHERE v.channel = 'web'
                    AND v.external_order_no = l.external_order_no AND v.sku = l.sku)),
m AS (SELECT sku, month, sum(qty) AS qty FROM (SELECT * FROM s UNION ALL SELECT * FROM w)
      WHERE month <= DATE '2024-06-01' AND sku IN (SELECT sku FROM products WHERE dept_code = '3')
      GROUP BY sku, month),
spine AS (SELECT sku, CAST(unnest(generate_series(min(month), DATE '2024-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
          FROM m GROUP BY sku)
SELECT spine.sku, spine.month, CAST(coalesce(m.qty, 0) AS DECIMAL(28,3)) AS qty
FROM spine LEFT JOIN m ON m.sku = spine.sku AND m.month = spine.month
