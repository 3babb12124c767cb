-- Panel rows with a weight growing with the calendar year.
WITH p AS (SELECT * FROM {{monthly_sales_panel}} t),
y AS (SELECT y, 100.0 * dense_rank() OVER (ORDER BY y) / count(*) OVER () AS w
      FROM (SELECT DISTINCT year(month) AS y FROM p))
SELECT p.sku, p.month, p.qty, y.w AS year_weight FROM p JOIN y ON y.y = year(p.month)
