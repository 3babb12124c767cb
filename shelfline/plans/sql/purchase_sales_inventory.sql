-- Monthly purchases, net sales, opening and closing stock of department 3.
WITH months AS (SELECT CAST(m AS DATE) AS month
                FROM generate_series(DATE '2021-03-01', DATE '2024-06-01', INTERVAL 1 MONTH) t(m)),
rows AS (
  SELECT month, sku, qty AS opening, 0 AS purchase, 0 AS net_sale, qty AS closing
  FROM months JOIN stock_snapshots ON trim(snap_month) = strftime(month - INTERVAL 2 MONTH, '%Y%m')
  WHERE substr(warehouse, 4, 1) = '3' OR warehouse = 'HQ90'
  UNION ALL
  SELECT month, sku, CASE WHEN move_date < month THEN qty * direction ELSE 0 END,
    CASE WHEN move_date >= month AND doc_type IN ('PO', 'PR') AND substr(warehouse, 1, 4) IN ('TPE3', 'NTC3', 'KHH3')
         THEN qty * direction ELSE 0 END,
    CASE WHEN move_date >= month AND doc_type IN ('SO', 'SR') THEN -qty * direction ELSE 0 END,
    CASE WHEN move_date < month OR doc_type IN ('PO', 'PR', 'MO', 'MI', 'TI', 'TO', 'DA', 'SO', 'SR', 'LS', 'CV', 'SC',
                                                'RQ', 'SM', 'AD') THEN qty * direction ELSE 0 END
  FROM months JOIN stock_moves ON move_date >= month - INTERVAL 2 MONTH AND move_date < month + INTERVAL 1 MONTH
  WHERE substr(warehouse, 4, 1) = '3' OR warehouse = 'HQ90')
SELECT month, sku, CAST(coalesce(sum(opening), 0) AS DECIMAL(38,3)) AS opening,
  CAST(coalesce(sum(purchase), 0) AS DECIMAL(38,3)) AS purchase,
  CAST(coalesce(sum(net_sale), 0) AS DECIMAL(38,3)) AS net_sale, CAST(coalesce(sum(closing), 0) AS DECIMAL(38,3)) AS closing
FROM rows GROUP BY month, sku
