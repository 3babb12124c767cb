-- Net quantity, amount and distinct transactions per store and day, each till line counted once.
WITH l AS (SELECT DISTINCT ON (sale_date, store_code, till_no, txn_no, line_no) * FROM pos_lines)
SELECT store_code, sale_date, CAST(sum(qty) AS DECIMAL(38,3)) AS net_qty,
       CAST(sum(amount) AS DECIMAL(38,3)) AS net_amount,
       count(DISTINCT (till_no, txn_no)) AS n_txn
FROM l GROUP BY store_code, sale_date
