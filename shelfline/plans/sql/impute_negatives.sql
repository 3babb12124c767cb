-- Negative monthly quantities replaced by the sku's 25th percentile.
WITH p AS (SELECT * FROM {{monthly_sales_panel}} t),
q AS (SELECT sku, quantile_cont(CAST(qty AS DOUBLE), 0.25) AS p25 FROM p GROUP BY sku)
SELECT p.sku, p.month, CASE WHEN p.qty < 0 THEN q.p25 ELSE CAST(p.qty AS DOUBLE) END AS qty
FROM p JOIN q ON q.sku = p.sku
