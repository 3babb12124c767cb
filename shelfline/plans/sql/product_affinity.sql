-- Pairs of products that share a store or web basket.
WITH lines AS (
  SELECT concat_ws('|', 'pos', sale_date, store_code, till_no, txn_no) AS basket, sku
  FROM pos_lines p
  WHERE sale_type = '01' AND NOT EXISTS (
    SELECT 1 FROM void_records v WHERE v.channel = 'pos' AND v.sale_date = p.sale_date
      AND v.store_code = p.store_code AND v.till_no = p.till_no AND v.txn_no = p.txn_no)
  UNION
  SELECT concat_ws('|', 'web', order_no, order_type), sku
  FROM web_order_lines l
  WHERE EXISTS (SELECT 1 FROM web_orders h WHERE h.order_no = l.order_no AND h.order_type = l.order_type
                AND trim(h.confirmed) = 'Y')
    AND NOT EXISTS (SELECT 1 FROM void_records v WHERE v.channel = 'web'
                    AND v.external_order_no = l.external_order_no AND v.sku = l.sku)),
sold AS (SELECT sku, count(*) AS n FROM lines GROUP BY sku),
total AS (SELECT count(DISTINCT basket) AS n FROM lines),
pairs AS (SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets
          FROM lines a JOIN lines b ON a.basket = b.basket AND a.sku < b.sku GROUP BY 1, 2)
SELECT sku_a, sku_b, baskets, baskets / total.n AS support, baskets / a.n AS confidence_ab,
  baskets / b.n AS confidence_ba, (baskets / a.n) / (b.n / total.n) AS lift
FROM pairs JOIN sold a ON a.sku = sku_a JOIN sold b ON b.sku = sku_b CROSS JOIN total
