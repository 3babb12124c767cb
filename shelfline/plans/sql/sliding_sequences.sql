-- Twelve previous values and the current value for each month with full history.
SELECT sku, month, inputs, targets FROM (
  SELECT sku, month,
         list(CAST(qty AS DOUBLE)) OVER (PARTITION BY sku ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS inputs,
         [CAST(qty AS DOUBLE)] AS targets,
         row_number() OVER (PARTITION BY sku ORDER BY month) AS pos
  FROM {{monthly_sales_panel}} t)
WHERE pos > 12
