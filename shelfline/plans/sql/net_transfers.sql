-- Confirmed June 2024 transfers from department 1 to departments 2 and 3, net of returns.
WITH t AS (SELECT *,
             (from_wh = 'HQ90' OR substr(from_wh, 4, 1) = '1') AS from_sender,
             (to_wh = 'HQ90' OR substr(to_wh, 4, 1) = '1') AS to_sender,
             (from_wh <> 'HQ90' AND substr(from_wh, 4, 1) IN ('2', '3')) AS from_receiver,
             (to_wh <> 'HQ90' AND substr(to_wh, 4, 1) IN ('2', '3')) AS to_receiver
           FROM transfer_lines
           WHERE doc_date >= DATE '2024-06-01' AND doc_date < DATE '2024-07-01' AND upper(trim(confirmed)) = 'Y'),
g AS (SELECT sku, sum(qty) FILTER (WHERE doc_type = 'TF' AND from_sender AND to_receiver) AS s,
             coalesce(sum(qty) FILTER (WHERE doc_type = 'TB' AND from_receiver AND to_sender), 0) AS r
      FROM t GROUP BY sku)
SELECT sku, CAST(s AS DECIMAL(38,3)) AS sent, CAST(r AS DECIMAL(38,3)) AS returned, CAST(s - r AS DECIMAL(38,3)) AS net
FROM g WHERE s IS NOT NULL
