-- Current unit cost from stock value, else a usable fallback price.
SELECT sku, CASE WHEN stock_qty <> 0 THEN CAST(stock_value AS DOUBLE) / CAST(stock_qty AS DOUBLE)
                 ELSE CAST(coalesce(nullif(std_price, 0), nullif(last_price, 0)) AS DOUBLE) END AS unit_cost
FROM products
