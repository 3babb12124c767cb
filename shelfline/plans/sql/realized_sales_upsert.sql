-- Monthly net store sales per department, month, store and sku (full computation).
WITH p AS (SELECT DISTINCT * FROM pos_lines WHERE sale_type IN ('01', '02', '05')),
g AS (SELECT date_trunc('month', sale_date)::DATE AS month, store_code, sku,
        coalesce(sum(qty) FILTER (WHERE sale_type = '01'), 0) - coalesce(sum(abs(qty)) FILTER (WHERE sale_type = '02'), 0)
          + coalesce(sum(qty) FILTER (WHERE sale_type = '05'), 0) AS nq,
        coalesce(sum(amount) FILTER (WHERE sale_type = '01'), 0) - coalesce(sum(abs(amount)) FILTER (WHERE sale_type = '02'), 0) AS na
      FROM p GROUP BY ALL)
SELECT pr.dept_code, g.month, g.store_code, g.sku, CAST(nq AS DECIMAL(38,3)) AS net_qty, CAST(na AS DECIMAL(38,3)) AS net_amount
FROM g LEFT JOIN products pr ON pr.sku = g.sku
