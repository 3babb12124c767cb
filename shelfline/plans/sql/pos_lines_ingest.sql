-- Clean till lines: distinct, known sku, valid sale type and sign, no conflicting versions.
WITH d AS (SELECT DISTINCT * FROM pos_lines),
v AS (SELECT *, count(*) OVER (PARTITION BY sale_date, store_code, till_no, txn_no, line_no) AS n FROM d)
SELECT sale_date, store_code, till_no, txn_no, line_no,
       CASE WHEN rtrim(member_code) = '' THEN NULL ELSE rtrim(member_code) END AS member_code,
       sale_type, sku, qty, amount, sold_at, loaded_at
FROM v
WHERE n = 1 AND sku IN (SELECT sku FROM products) AND sale_type IN ('01', '02', '05', '07')
  AND qty <> 0 AND NOT (sale_type = '02' AND qty > 0)
