-- The latest twelve months of each series.
SELECT * FROM (SELECT sku, month, qty, CAST(row_number() OVER (PARTITION BY sku ORDER BY month DESC) AS INTEGER) AS rank
               FROM {{monthly_sales_panel}} t) WHERE rank <= 12
