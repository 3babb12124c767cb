-- June 2024 roll-forward for department 1.
WITH o AS (SELECT * FROM {{inventory_opening}} t),
m AS (SELECT sku, doc_type, qty * direction AS a FROM stock_moves
      WHERE move_date >= DATE '2024-06-01' AND move_date < DATE '2024-07-01' AND substr(warehouse, 4, 1) = '1'),
s AS (SELECT sku,
        coalesce(sum(a) FILTER (WHERE doc_type IN ('PO', 'PR')), 0) AS purchase,
        coalesce(sum(a) FILTER (WHERE doc_type IN ('MO', 'MI')), 0) AS processing,
        coalesce(sum(a) FILTER (WHERE doc_type IN ('TI', 'TO')), 0) AS transfer,
        coalesce(sum(a) FILTER (WHERE doc_type = 'DA'), 0) AS disassembly,
        coalesce(sum(a) FILTER (WHERE doc_type = 'SO'), 0) AS sale,
        coalesce(sum(a) FILTER (WHERE doc_type = 'SR'), 0) AS ret,
        coalesce(sum(a) FILTER (WHERE doc_type = 'LS'), 0) AS loss,
        coalesce(sum(a) FILTER (WHERE doc_type = 'CV'), 0) AS count_variance,
        coalesce(sum(a) FILTER (WHERE doc_type = 'SC'), 0) AS scrap,
        coalesce(sum(a) FILTER (WHERE doc_type = 'RQ'), 0) AS requisition,
        coalesce(sum(a) FILTER (WHERE doc_type = 'SM'), 0) AS sample,
        coalesce(sum(a) FILTER (WHERE doc_type = 'AD'), 0) AS adjustment,
        coalesce(sum(a) FILTER (WHERE doc_type NOT IN ('PO','PR','MO','MI','TI','TO','DA','SO','SR','LS','CV','SC','RQ','SM','AD')), 0) AS unclassified
      FROM m GROUP BY sku),
k AS (SELECT sku FROM o UNION SELECT sku FROM s)
SELECT k.sku, CAST(coalesce(o.opening, 0) AS DECIMAL(38,3)) AS opening,
  CAST(coalesce(purchase, 0) AS DECIMAL(38,3)) AS purchase, CAST(coalesce(processing, 0) AS DECIMAL(38,3)) AS processing,
  CAST(coalesce(transfer, 0) AS DECIMAL(38,3)) AS transfer, CAST(-coalesce(disassembly, 0) AS DECIMAL(38,3)) AS disassembly,
  CAST(-coalesce(sale, 0) AS DECIMAL(38,3)) AS sale, CAST(coalesce(ret, 0) AS DECIMAL(38,3)) AS "return",
  CAST(-coalesce(loss, 0) AS DECIMAL(38,3)) AS loss, CAST(coalesce(count_variance, 0) AS DECIMAL(38,3)) AS count_variance,
  CAST(-coalesce(scrap, 0) AS DECIMAL(38,3)) AS scrap, CAST(-coalesce(requisition, 0) AS DECIMAL(38,3)) AS requisition,
  CAST(-coalesce(sample, 0) AS DECIMAL(38,3)) AS sample, CAST(coalesce(adjustment, 0) AS DECIMAL(38,3)) AS adjustment,
  CAST(coalesce(unclassified, 0) AS DECIMAL(38,3)) AS unclassified,
  CAST(coalesce(o.opening, 0) + coalesce(purchase, 0) + coalesce(processing, 0) + coalesce(transfer, 0)
       + coalesce(disassembly, 0) + coalesce(sale, 0) + coalesce(ret, 0) + coalesce(loss, 0) + coalesce(count_variance, 0)
       + coalesce(scrap, 0) + coalesce(requisition, 0) + coalesce(sample, 0) + coalesce(adjustment, 0) AS DECIMAL(38,3)) AS closing
FROM k LEFT JOIN o ON o.sku = k.sku LEFT JOIN s ON s.sku = k.sku
