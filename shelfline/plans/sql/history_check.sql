-- Series length and whether it covers 12 lags and 6 horizons.
SELECT sku, count(DISTINCT month) AS months, count(DISTINCT month) >= 19 AS enough
FROM {{monthly_sales_panel}} t GROUP BY sku
