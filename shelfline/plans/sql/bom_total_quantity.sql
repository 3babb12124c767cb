-- Stock of each product in base units through its ancestors.
WITH r AS (SELECT * FROM {{bom_conversion_rates}} t)
SELECT pr.sku, CAST(coalesce((SELECT sum(a.stock_qty * r.rate) FROM r JOIN products a ON a.sku = r.ancestor
                               WHERE r.sku = pr.sku), 0) AS DECIMAL(38,9)) AS total
FROM (SELECT DISTINCT sku FROM products) pr
