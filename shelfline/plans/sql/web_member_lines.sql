-- Confirmed consumer web lines net of voided (external order, sku) pairs.
SELECT d.order_no, d.order_type, d.line_no, d.order_date, trim(d.member_phone) AS phone, d.sku,
       d.external_order_no, d.quantity, d.amount
FROM {{web_order_documents}} d
WHERE trim(d.confirmed) = 'Y' AND (d.customer_code LIKE 'EC%' OR d.customer_code LIKE 'APP%') AND d.amount >= 0
  AND NOT EXISTS (SELECT 1 FROM void_records v WHERE v.channel = 'web'
                  AND v.external_order_no = d.external_order_no AND v.sku = d.sku)
