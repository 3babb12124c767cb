-- Lines removed by voids per channel and month.
WITH s AS (
  SELECT 'store' AS channel, date_trunc('month', p.sale_date)::DATE AS month, p.amount
  FROM (SELECT DISTINCT * FROM pos_lines) p
  WHERE EXISTS (SELECT 1 FROM void_records v WHERE v.channel = 'pos' AND v.sale_date = p.sale_date
                AND v.store_code = p.store_code AND v.till_no = p.till_no AND v.txn_no = p.txn_no)),
w AS (
  SELECT 'web' AS channel, date_trunc('month', h.order_date)::DATE AS month, l.amount
  FROM (SELECT DISTINCT * FROM web_order_lines) l
  LEFT JOIN (SELECT DISTINCT order_no, order_type, order_date FROM web_orders) h
    ON h.order_no = l.order_no AND h.order_type = l.order_type
  WHERE EXISTS (SELECT 1 FROM void_records v WHERE v.channel = 'web'
                AND v.external_order_no = l.external_order_no AND v.sku = l.sku))
SELECT channel, month, count(*) AS lines, CAST(sum(amount) AS DECIMAL(38,3)) AS amount
FROM (SELECT * FROM s UNION ALL SELECT * FROM w) GROUP BY channel, month
