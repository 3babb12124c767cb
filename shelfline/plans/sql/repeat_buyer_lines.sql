-- Order lines of phones with at least two distinct purchase days before as_of.
WITH o AS (SELECT * FROM {{member_order_lines}} t WHERE order_date < DATE '2024-07-01'),
k AS (SELECT phone FROM o GROUP BY phone HAVING count(DISTINCT order_date) >= 2)
SELECT channel, source_ref, line_no, sku, phone, order_date, quantity, amount
FROM o WHERE phone IN (SELECT phone FROM k)
