-- Gas-cylinder units bought since 2024-01-01 per phone, pack sizes multiplied in.
SELECT phone, CAST(sum(CASE WHEN category_2 = 'Gas Cylinder' AND amount > 0 AND quantity > 0
                             AND order_date >= DATE '2024-01-01'
                        THEN quantity * CASE WHEN product_name IS NULL THEN 1 ELSE
                             (CASE WHEN contains(product_name, '2入') OR contains(product_name, '二入') THEN 2 ELSE 1 END)
                           * (CASE WHEN contains(product_name, '3入') OR contains(product_name, '三入') THEN 3 ELSE 1 END)
                           * (CASE WHEN contains(product_name, '4入') OR contains(product_name, '四入') THEN 4 ELSE 1 END)
                           * (CASE WHEN contains(product_name, '5入') OR contains(product_name, '五入') THEN 5 ELSE 1 END) END
                        ELSE 0 END) AS DECIMAL(38,3)) AS units
FROM {{member_order_lines}} t GROUP BY phone
