-- Distinct web order lines left-joined to distinct headers.
SELECT l.order_no, l.order_type, l.line_no, l.sku,
       CAST(l.qty + coalesce(l.qty_extra, 0) AS DECIMAL(18,3)) AS quantity, l.amount, l.external_order_no,
       h.order_date, h.customer_code, h.member_phone, h.channel, h.confirmed, h.placed_at
FROM (SELECT DISTINCT * FROM web_order_lines) l
LEFT JOIN (SELECT DISTINCT order_no, order_type, order_date, customer_code, member_phone, channel, confirmed, placed_at
           FROM web_orders) h
  ON l.order_no = h.order_no AND l.order_type = h.order_type
