-- Days without till lines between each store's first and last sale day.
WITH d AS (SELECT store_code, min(sale_date) AS f, max(sale_date) AS l FROM pos_lines GROUP BY store_code),
cal AS (SELECT store_code, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM d)
SELECT store_code, missing_date FROM cal
WHERE NOT EXISTS (SELECT 1 FROM pos_lines p WHERE p.store_code = cal.store_code AND p.sale_date = cal.missing_date)
