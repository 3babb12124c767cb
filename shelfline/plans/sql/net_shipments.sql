-- Confirmed June 2024 shipments into department-3 warehouses net of their returns.
WITH t AS (SELECT * FROM transfer_lines
           WHERE doc_date >= DATE '2024-06-01' AND doc_date < DATE '2024-07-01' AND upper(trim(confirmed)) = 'Y'),
u AS (SELECT sku, to_wh AS warehouse, qty AS s, 0 AS r FROM t WHERE doc_type = 'SH' AND substr(to_wh, 4, 1) = '3'
      UNION ALL
      SELECT sku, from_wh, 0, qty FROM t WHERE doc_type = 'SB' AND substr(from_wh, 4, 1) = '3')
SELECT sku, warehouse, CAST(sum(s) AS DECIMAL(38,3)) AS sent, CAST(sum(r) AS DECIMAL(38,3)) AS returned,
       CAST(sum(s) - sum(r) AS DECIMAL(38,3)) AS net
FROM u GROUP BY sku, warehouse
