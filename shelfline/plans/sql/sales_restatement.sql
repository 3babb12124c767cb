-- Monthly sales as known at the end of the month and of the next three, beside the final figure.
WITH lines AS (
  SELECT 'store' AS channel, date_trunc('month', p.sale_date)::DATE AS month, p.amount, p.loaded_at AS known_at,
         (SELECT min(voided_at) FROM void_records v WHERE v.channel = 'pos' AND v.sale_date = p.sale_date
          AND v.store_code = p.store_code AND v.till_no = p.till_no AND v.txn_no = p.txn_no) AS removed_at
  FROM (SELECT DISTINCT * FROM pos_lines) p
  UNION ALL
  SELECT 'web', date_trunc('month', h.order_date)::DATE, l.amount, greatest(l.loaded_at, h.loaded_at),
         (SELECT min(voided_at) FROM void_records v WHERE v.channel = 'web'
          AND v.external_order_no = l.external_order_no AND v.sku = l.sku)
  FROM (SELECT DISTINCT * FROM web_order_lines) l
  JOIN (SELECT DISTINCT * FROM web_orders) h ON h.order_no = l.order_no AND h.order_type = l.order_type
  WHERE trim(h.confirmed) = 'Y'),
closings AS (
  SELECT *, month + to_months(CAST(months_after + 1 AS INTEGER)) AS closing
  FROM lines, (SELECT unnest([0, 1, 2, 3]) AS months_after)),
sums AS (
  SELECT channel, month, months_after,
         coalesce(sum(amount) FILTER (WHERE known_at < closing AND (removed_at IS NULL OR removed_at >= closing)), 0) AS amount,
         coalesce(sum(amount) FILTER (WHERE removed_at IS NULL), 0) AS final_amount
  FROM closings GROUP BY ALL)
SELECT *, final_amount - amount AS change FROM sums
