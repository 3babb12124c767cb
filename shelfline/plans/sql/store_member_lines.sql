-- Member store sale lines of unvoided transactions.
SELECT p.sale_date, p.store_code, p.till_no, p.txn_no, p.line_no, m.member_id, m.phone, p.sku, p.qty, p.amount
FROM (SELECT DISTINCT * FROM pos_lines) p
JOIN members m ON rtrim(p.member_code) = rtrim(m.member_code)
WHERE p.sale_type = '01' AND p.amount >= 0
  AND NOT EXISTS (SELECT 1 FROM void_records v WHERE v.channel = 'pos' AND v.sale_date = p.sale_date
                  AND v.store_code = p.store_code AND v.till_no = p.till_no AND v.txn_no = p.txn_no)
