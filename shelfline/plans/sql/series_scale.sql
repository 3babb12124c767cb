-- Min-max scaling of each series to [-1, 1].
WITH p AS (SELECT sku, month, CAST(qty AS DOUBLE) AS qty FROM {{monthly_sales_panel}} t),
b AS (SELECT sku, min(qty) AS lo, max(qty) AS hi FROM p GROUP BY sku)
SELECT p.sku, p.month, p.qty,
       CASE WHEN hi = lo THEN -1.0 ELSE -1.0 + 2.0 * (p.qty - lo) / (hi - lo) END AS scaled, lo, hi
FROM p JOIN b ON b.sku = p.sku
