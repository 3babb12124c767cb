-- Order lines per phone and calendar year.
SELECT phone, CAST(year(order_date) AS INTEGER) AS year, count(*) AS lines
FROM {{member_order_lines}} t GROUP BY ALL
